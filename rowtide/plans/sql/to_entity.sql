WITH
-- include: _classified
SELECT topic, "partition", "offset", Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags FROM audit
WHERE outcome IN ('inserted', 'updated', 'deleted', 'ignored')
