WITH
-- include: _winners
,
sent AS (SELECT DISTINCT batch_name, Contract_ID FROM sent_batches)
SELECT s.batch_name, s.Contract_ID, CASE WHEN w.event_type = 'delete' THEN 'deleted' ELSE 'never_applied' END AS reason
FROM sent s LEFT JOIN winners w ON w.Contract_ID = s.Contract_ID
WHERE w.Contract_ID IS NULL OR w.event_type = 'delete'
