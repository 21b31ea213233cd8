WITH
-- include: _classified
,
state AS (
    SELECT Contract_ID, 'insert' AS event_type, 0 AS origin, NULL::INTEGER AS sequence, NULL::INTEGER AS event_number,
           NULL::TIMESTAMPTZ AS message_ts, NULL::VARCHAR AS topic, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset", Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags
    FROM contract_snapshot
    UNION ALL
    SELECT Contract_ID, event_type, 1, sequence, event_number, message_ts, topic, "partition", "offset", Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags
    FROM classified WHERE outcome IN ('inserted', 'updated', 'deleted')
),
w AS (
    SELECT * FROM state
    QUALIFY row_number() OVER (PARTITION BY Contract_ID ORDER BY origin DESC, sequence DESC NULLS LAST, event_number DESC NULLS LAST, message_ts DESC NULLS LAST, topic DESC NULLS LAST, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) = 1
),
after AS (SELECT Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags FROM w WHERE event_type <> 'delete')
SELECT coalesce(b.Contract_ID, a.Contract_ID) AS Contract_ID,
       CASE WHEN b.Contract_ID IS NULL THEN 'added' WHEN a.Contract_ID IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM contract_snapshot b FULL OUTER JOIN after a ON b.Contract_ID = a.Contract_ID
WHERE b.Contract_ID IS NULL OR a.Contract_ID IS NULL
   OR b.Product_IDs IS DISTINCT FROM a.Product_IDs OR b.Service_IDs IS DISTINCT FROM a.Service_IDs OR b.ContractInfoAssets IS DISTINCT FROM a.ContractInfoAssets OR b.ContractOperations IS DISTINCT FROM a.ContractOperations OR b.Channels IS DISTINCT FROM a.Channels OR b.ApplicableLocation IS DISTINCT FROM a.ApplicableLocation OR b.Tags IS DISTINCT FROM a.Tags
