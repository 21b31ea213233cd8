WITH present AS (SELECT DISTINCT topic, "partition", "offset" FROM change_messages),
nxt AS (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset FROM present)
SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end
FROM nxt WHERE next_offset > "offset" + 1
