WITH
-- include: _classified
SELECT Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags FROM contract_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM classified c WHERE c.outcome = 'deleted' AND c.Contract_ID = s.Contract_ID)
