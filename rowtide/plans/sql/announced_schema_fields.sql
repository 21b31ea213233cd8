WITH
-- include: _classified
,
docs AS (
    SELECT topic, "partition", "offset", CASE WHEN json_valid(value) THEN value END AS j FROM audit
    WHERE outcome = 'skipped_schema'
),
arrays AS (
    SELECT topic, "partition", "offset", j FROM docs
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.fields') = 'ARRAY'
),
elems AS (
    SELECT topic, "partition", "offset", j, unnest(range(CAST(json_array_length(j, '$.fields') AS BIGINT))) AS pos FROM arrays
),
pairs AS (
    SELECT DISTINCT topic, "partition", "offset",
        json_extract_string(j, '$.fields[' || pos || '].name') AS field_name,
        CASE WHEN json_type(j, '$.fields[' || pos || '].type') = 'VARCHAR'
             THEN json_extract_string(j, '$.fields[' || pos || '].type')
             ELSE CAST(json_extract(j, '$.fields[' || pos || '].type') AS VARCHAR) END AS field_type
    FROM elems
)
SELECT field_name, field_type, count(*)::BIGINT AS announcements FROM pairs GROUP BY field_name, field_type
