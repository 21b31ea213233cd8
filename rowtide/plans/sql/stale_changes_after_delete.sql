WITH
-- include: _classified
,
a AS (SELECT * FROM audit WHERE outcome IN ('inserted', 'updated', 'deleted'))
SELECT m.topic, m."partition", m."offset", m.Contract_ID, m.sequence, m.event_number
FROM a m WHERE m.event_type IN ('insert', 'update_after') AND EXISTS (
    SELECT 1 FROM a d WHERE d.event_type = 'delete' AND d.Contract_ID = m.Contract_ID AND d.message_ts < m.message_ts
      AND (coalesce(d.sequence, -2147483649), coalesce(d.event_number, -2147483649)) >
          (coalesce(m.sequence, -2147483649), coalesce(m.event_number, -2147483649)))
