WITH
-- include: _classified
,
a AS (SELECT * FROM audit WHERE outcome IN ('inserted', 'updated', 'deleted')),
marked AS (
    SELECT m.Contract_ID, EXISTS (
        SELECT 1 FROM a o WHERE o.Contract_ID = m.Contract_ID AND o.message_ts < m.message_ts
          AND (coalesce(o.sequence, -2147483649), coalesce(o.event_number, -2147483649)) >
              (coalesce(m.sequence, -2147483649), coalesce(m.event_number, -2147483649))
    ) AS late
    FROM a m
)
SELECT Contract_ID, count(*) FILTER (WHERE late)::BIGINT AS late_changes, count(*)::BIGINT AS changes
FROM marked GROUP BY Contract_ID HAVING count(*) FILTER (WHERE late) > 0
