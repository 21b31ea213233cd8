WITH
-- include: _winners
SELECT Contract_ID, event_type, sequence, event_number, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags FROM winners
