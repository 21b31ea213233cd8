WITH c AS (
    SELECT group_id, topic, "partition", arg_max(committed_offset, commit_id) AS committed_offset
    FROM consumer_offsets GROUP BY group_id, topic, "partition"
),
present AS (SELECT DISTINCT topic, "partition", "offset" FROM change_messages)
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       (SELECT max("offset") + 1 FROM present p WHERE p.topic = c.topic AND p."partition" = c."partition") AS end_offset,
       (SELECT count(*) FROM present p WHERE p.topic = c.topic AND p."partition" = c."partition" AND p."offset" >= c.committed_offset)::BIGINT AS lag
FROM c
