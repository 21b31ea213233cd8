WITH
-- include: _winners
,
docs AS (
    SELECT Contract_ID, CASE WHEN json_valid(ContractOperations) THEN ContractOperations END AS j FROM replica
),
maps AS (
    SELECT Contract_ID, json_extract(j, '$.ContractOperations') AS m FROM docs
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.ContractOperations') = 'OBJECT'
),
members AS (
    SELECT Contract_ID, m, unnest(json_keys(m)) AS operation FROM maps
),
vals AS (
    SELECT Contract_ID, operation, json_extract(m, '$."' || replace(operation, '"', '\"') || '"') AS v FROM members
)
SELECT Contract_ID, operation,
       CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') ELSE CAST(v AS VARCHAR) END AS flag
FROM vals
