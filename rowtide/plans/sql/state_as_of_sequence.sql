WITH
-- include: _classified
,
w AS (
    SELECT * FROM classified
    WHERE outcome IN ('inserted', 'updated', 'deleted') AND (sequence IS NULL OR sequence <= 704800000)
    QUALIFY row_number() OVER (PARTITION BY Contract_ID ORDER BY sequence DESC NULLS LAST, event_number DESC NULLS LAST, message_ts DESC NULLS LAST, topic DESC NULLS LAST, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) = 1
)
SELECT Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags FROM w WHERE event_type <> 'delete'
