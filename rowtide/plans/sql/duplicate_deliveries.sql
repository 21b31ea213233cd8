WITH
-- include: _classified
SELECT Contract_ID, sequence, event_number, event_type, count(*)::BIGINT AS copies, count(DISTINCT value)::BIGINT AS distinct_values
FROM audit WHERE outcome IN ('inserted', 'updated', 'deleted', 'ignored')
GROUP BY Contract_ID, sequence, event_number, event_type HAVING count(*) >= 2
