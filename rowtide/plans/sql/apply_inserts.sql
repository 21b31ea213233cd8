WITH
-- include: _classified
,
ch AS (
    SELECT * FROM classified WHERE outcome = 'inserted'
    QUALIFY row_number() OVER (PARTITION BY Contract_ID ORDER BY sequence DESC NULLS LAST, event_number DESC NULLS LAST, message_ts DESC NULLS LAST, topic DESC NULLS LAST, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) = 1
)
SELECT Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags FROM ch
UNION ALL
SELECT Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags FROM contract_snapshot s WHERE NOT EXISTS (SELECT 1 FROM ch WHERE ch.Contract_ID = s.Contract_ID)
