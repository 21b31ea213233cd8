WITH
-- include: _winners
SELECT Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags FROM replica r WHERE EXISTS (SELECT 1 FROM sent_batches s WHERE s.Contract_ID = r.Contract_ID)
