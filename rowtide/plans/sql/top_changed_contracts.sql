WITH
-- include: _classified
,
counts AS (
    SELECT Contract_ID, count(*) AS changes FROM (
        SELECT DISTINCT Contract_ID, sequence, event_number, event_type FROM audit
        WHERE outcome IN ('inserted', 'updated', 'deleted')) t
    GROUP BY Contract_ID
)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, Contract_ID ASC) AS INTEGER) AS rank, Contract_ID, changes::BIGINT AS changes
FROM counts ORDER BY changes DESC, Contract_ID ASC LIMIT 20
