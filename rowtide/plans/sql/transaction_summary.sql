WITH
-- include: _classified
,
t AS (
    SELECT DISTINCT sequence, event_number, event_type, Contract_ID FROM audit
    WHERE outcome IN ('inserted', 'updated', 'deleted', 'ignored') AND server_id IS NOT NULL AND sequence IS NOT NULL
)
SELECT sequence, count(*)::BIGINT AS changes, count(DISTINCT Contract_ID)::BIGINT AS contracts, max(event_number) AS max_event_number
FROM t GROUP BY sequence
