WITH
-- include: _classified
,
counted AS (
    SELECT * FROM classified WHERE outcome IN ('inserted', 'updated', 'deleted')
    QUALIFY row_number() OVER (PARTITION BY Contract_ID, sequence, event_number
                               ORDER BY message_ts DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
),
walk AS (
    SELECT *,
        lead(sequence) OVER k AS end_sequence, lead(event_number) OVER k AS end_event_number,
        lead(1) OVER k IS NULL AS is_current, lag(event_type) OVER k AS prev_type
    FROM counted
    WINDOW k AS (PARTITION BY Contract_ID ORDER BY sequence ASC NULLS FIRST, event_number ASC NULLS FIRST)
)
SELECT Contract_ID, sequence, event_number, end_sequence, end_event_number, is_current, Product_IDs, Service_IDs, ContractInfoAssets, ContractOperations, Channels, ApplicableLocation, Tags
FROM walk WHERE event_type IN ('insert', 'update_after')
