WITH
-- include: _classified
SELECT outcome, topic, CAST(message_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS messages
FROM audit WHERE outcome IN ('invalid_json', 'invalid_event_type', 'invalid_key')
GROUP BY 1, 2, 3
