WITH
-- include: _classified
,
days AS (
    SELECT unnest(range(
        CAST((SELECT min("timestamp" AT TIME ZONE 'UTC') FROM change_messages) AS DATE),
        CAST((SELECT max("timestamp" AT TIME ZONE 'UTC') FROM change_messages) AS DATE) + INTERVAL 1 day,
        INTERVAL 1 day)) AS day
),
applied AS (SELECT * FROM classified WHERE outcome IN ('inserted', 'updated', 'deleted')),
upto AS (
    SELECT d.day, a.Contract_ID, a.event_type
    FROM days d JOIN applied a ON (a.message_ts AT TIME ZONE 'UTC') < d.day + INTERVAL 1 day
    QUALIFY row_number() OVER (PARTITION BY d.day, a.Contract_ID ORDER BY sequence DESC NULLS LAST, event_number DESC NULLS LAST, message_ts DESC NULLS LAST, topic DESC NULLS LAST, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) = 1
)
SELECT CAST(d.day AS DATE) AS day, count(u.Contract_ID) FILTER (WHERE u.event_type <> 'delete')::BIGINT AS live_contracts
FROM days d LEFT JOIN upto u ON u.day = d.day
GROUP BY d.day
