WITH
-- include: _classified
SELECT topic, "partition", "offset", decodes IS NOT TRUE AS decode_error, domain, server_id, sequence, event_number, "timestamp", event_type, Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags
FROM classified WHERE outcome NOT IN ('skipped_schema', 'skipped_empty')
