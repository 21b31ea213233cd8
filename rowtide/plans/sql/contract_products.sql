WITH
-- include: _winners
,
docs AS (
    SELECT Contract_ID, CASE WHEN json_valid(Product_IDs) THEN Product_IDs END AS j FROM replica
),
lists AS (
    SELECT Contract_ID, j FROM docs
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.ProductIDs') = 'ARRAY'
),
elems AS (
    SELECT Contract_ID, j, unnest(range(CAST(json_array_length(j, '$.ProductIDs') AS BIGINT))) AS pos FROM lists
),
picked AS (
    SELECT Contract_ID, pos, json_extract(j, '$.ProductIDs[' || pos || ']') AS e FROM elems
)
SELECT Contract_ID, CAST(pos AS INTEGER) AS position,
       CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.ID') = 'VARCHAR'
            THEN json_extract_string(e, '$.ID') END AS product_id
FROM picked
