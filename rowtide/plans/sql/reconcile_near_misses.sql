WITH
-- include: _winners
,
sent AS (SELECT DISTINCT batch_name, Contract_ID FROM sent_batches),
missing AS (SELECT * FROM sent s WHERE NOT EXISTS (SELECT 1 FROM replica r WHERE r.Contract_ID = s.Contract_ID))
SELECT m.batch_name, m.Contract_ID, r.Contract_ID AS replica_key
FROM missing m JOIN replica r ON upper(trim(r.Contract_ID)) = upper(trim(m.Contract_ID))
