-- Every landed message with its outcome and decoded record (repeats kept),
-- then `audit`: one row per distinct (topic, partition, offset).
valid_json AS (
    SELECT topic, "partition", "offset", "timestamp" AS message_ts, value,
           starts_with(value, '{"namespace": "MaxScaleChangeDataSchema.avro", "type": "record", "name": "ChangeRecord", "fields":') AS is_schema,
           (value IS NULL OR regexp_full_match(value, '[ \t\r\n]*(null)?[ \t\r\n]*')) AS is_empty,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS j0
    FROM change_messages
),
objects AS (
    SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM valid_json
),
typed AS (
    SELECT *,
        j IS NOT NULL
        AND (json_type(j, '$.domain') IS NULL OR json_type(j, '$.domain') = 'NULL'
             OR (json_type(j, '$.domain') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.domain') AS INTEGER) IS NOT NULL))
        AND (json_type(j, '$.server_id') IS NULL OR json_type(j, '$.server_id') = 'NULL'
             OR (json_type(j, '$.server_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.server_id') AS INTEGER) IS NOT NULL))
        AND (json_type(j, '$.sequence') IS NULL OR json_type(j, '$.sequence') = 'NULL'
             OR (json_type(j, '$.sequence') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.sequence') AS INTEGER) IS NOT NULL))
        AND (json_type(j, '$.event_number') IS NULL OR json_type(j, '$.event_number') = 'NULL'
             OR (json_type(j, '$.event_number') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.event_number') AS INTEGER) IS NOT NULL))
        AND (json_type(j, '$.timestamp') IS NULL OR json_type(j, '$.timestamp') = 'NULL'
             OR (json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.timestamp') AS INTEGER) IS NOT NULL))
        AS decodes
    FROM objects
),
fields AS (
    SELECT topic, "partition", "offset", message_ts, value, is_schema, is_empty, decodes,
        CASE WHEN decodes THEN TRY_CAST(json_extract_string(j, '$.domain') AS INTEGER) END AS domain,
        CASE WHEN decodes THEN TRY_CAST(json_extract_string(j, '$.server_id') AS INTEGER) END AS server_id,
        CASE WHEN decodes THEN TRY_CAST(json_extract_string(j, '$.sequence') AS INTEGER) END AS sequence,
        CASE WHEN decodes THEN TRY_CAST(json_extract_string(j, '$.event_number') AS INTEGER) END AS event_number,
        CASE WHEN decodes THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS INTEGER) END AS "timestamp",
        CASE WHEN decodes THEN json_extract_string(j, '$.event_type') END AS event_type,
        CASE WHEN decodes THEN json_extract_string(j, '$.Contract_ID') END AS Contract_ID,
        CASE WHEN decodes THEN json_extract_string(j, '$.Product_IDs') END AS Product_IDs,
        CASE WHEN decodes THEN json_extract_string(j, '$.Service_IDs') END AS Service_IDs,
        CASE WHEN decodes THEN json_extract_string(j, '$.ContractInfoAssets') END AS ContractInfoAssets,
        CASE WHEN decodes THEN json_extract_string(j, '$.ContractOperations') END AS ContractOperations,
        CASE WHEN decodes THEN json_extract_string(j, '$.Channels') END AS Channels,
        CASE WHEN decodes THEN json_extract_string(j, '$.ApplicableLocation') END AS ApplicableLocation,
        CASE WHEN decodes THEN json_extract_string(j, '$.Tags') END AS Tags
    FROM typed
),
classified AS (
    SELECT *,
        CASE
            WHEN is_schema THEN 'skipped_schema'
            WHEN is_empty THEN 'skipped_empty'
            WHEN NOT decodes THEN 'invalid_json'
            WHEN event_type IS NULL OR event_type NOT IN ('insert', 'update_before', 'update_after', 'delete') THEN 'invalid_event_type'
            WHEN Contract_ID IS NULL THEN 'invalid_key'
            WHEN event_type = 'insert' THEN 'inserted'
            WHEN event_type = 'update_after' THEN 'updated'
            WHEN event_type = 'delete' THEN 'deleted'
            ELSE 'ignored'
        END AS outcome
    FROM fields
),
audit AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM classified
)
