WITH
-- include: _classified
SELECT topic, "partition", "offset", Contract_ID,
  CASE outcome WHEN 'inserted' THEN 'insert' WHEN 'updated' THEN 'update' ELSE 'delete' END AS action
FROM audit WHERE outcome IN ('inserted', 'updated', 'deleted')
