WITH
-- include: _classified
SELECT time_bucket(INTERVAL 1 hour, message_ts AT TIME ZONE 'UTC') AS window_start, event_type, count(*)::BIGINT AS changes
FROM audit WHERE outcome IN ('inserted', 'updated', 'deleted', 'ignored')
GROUP BY 1, 2
