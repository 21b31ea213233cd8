-- Winning applied change per Contract_ID (tombstones included).
-- include: _classified
,
winners AS (
    SELECT * FROM classified
    WHERE outcome IN ('inserted', 'updated', 'deleted')
    QUALIFY row_number() OVER (
        PARTITION BY Contract_ID
        ORDER BY sequence DESC NULLS LAST, event_number DESC NULLS LAST,
                 message_ts DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
),
replica AS (
    SELECT Contract_ID, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations,
           Channels, ApplicableLocation, Tags
    FROM winners WHERE event_type <> 'delete'
)
