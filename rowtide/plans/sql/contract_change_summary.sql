WITH
-- include: _winners
,
t AS (SELECT DISTINCT Contract_ID, event_type, sequence, event_number FROM audit WHERE outcome IN ('inserted', 'updated', 'deleted'))
SELECT t.Contract_ID,
       count(*) FILTER (WHERE event_type = 'insert')::BIGINT AS inserts,
       count(*) FILTER (WHERE event_type = 'update_after')::BIGINT AS updates,
       count(*) FILTER (WHERE event_type = 'delete')::BIGINT AS deletes,
       min(sequence) AS first_sequence, max(sequence) AS last_sequence,
       bool_or(r.Contract_ID IS NOT NULL) AS live
FROM t LEFT JOIN replica r ON r.Contract_ID = t.Contract_ID
GROUP BY t.Contract_ID
