WITH points AS (
    SELECT topic, "partition", arg_max(committed_offset, commit_id) AS resume
    FROM consumer_offsets WHERE group_id = 'contract-replicator' GROUP BY topic, "partition"
)
SELECT DISTINCT ON (m.topic, m."partition", m."offset") m.topic, m."partition", m."offset", m."timestamp"
FROM change_messages m LEFT JOIN points p ON m.topic = p.topic AND m."partition" = p."partition"
WHERE p.resume IS NULL OR m."offset" >= p.resume
