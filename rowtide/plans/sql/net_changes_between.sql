WITH
-- include: _classified
,
w1 AS (
    SELECT * FROM classified
    WHERE outcome IN ('inserted', 'updated', 'deleted') AND (sequence IS NULL OR sequence <= 400000000)
    QUALIFY row_number() OVER (PARTITION BY Contract_ID ORDER BY sequence DESC NULLS LAST, event_number DESC NULLS LAST, message_ts DESC NULLS LAST, topic DESC NULLS LAST, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) = 1
),
w2 AS (
    SELECT * FROM classified
    WHERE outcome IN ('inserted', 'updated', 'deleted') AND (sequence IS NULL OR sequence <= 704800000)
    QUALIFY row_number() OVER (PARTITION BY Contract_ID ORDER BY sequence DESC NULLS LAST, event_number DESC NULLS LAST, message_ts DESC NULLS LAST, topic DESC NULLS LAST, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) = 1
),
b AS (SELECT Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags FROM w1 WHERE event_type <> 'delete'),
a AS (SELECT Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags FROM w2 WHERE event_type <> 'delete')
SELECT coalesce(b.Contract_ID, a.Contract_ID) AS Contract_ID,
       CASE WHEN b.Contract_ID IS NULL THEN 'added' WHEN a.Contract_ID IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM b FULL OUTER JOIN a ON b.Contract_ID = a.Contract_ID
WHERE b.Contract_ID IS NULL OR a.Contract_ID IS NULL
   OR b.Product_IDs IS DISTINCT FROM a.Product_IDs OR b.Service_IDs IS DISTINCT FROM a.Service_IDs OR b.ContractInfoAssets IS DISTINCT FROM a.ContractInfoAssets OR b.ContractOperations IS DISTINCT FROM a.ContractOperations OR b.Channels IS DISTINCT FROM a.Channels OR b.ApplicableLocation IS DISTINCT FROM a.ApplicableLocation OR b.Tags IS DISTINCT FROM a.Tags
