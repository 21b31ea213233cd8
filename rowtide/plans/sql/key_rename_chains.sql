WITH
-- include: _classified
,
edges AS (
    SELECT DISTINCT b.sequence AS seq, b.Contract_ID AS src, a.Contract_ID AS dst
    FROM classified b JOIN classified a ON a.sequence = b.sequence AND a.event_number = b.event_number + 1
    WHERE b.outcome = 'ignored' AND a.outcome = 'updated' AND a.Contract_ID <> b.Contract_ID
),
starts AS (
    SELECT DISTINCT src FROM edges WHERE src NOT IN (SELECT dst FROM edges)
),
walk AS (
    SELECT * FROM (
        WITH RECURSIVE w(start_id, cur, last_seq, hops, visited, done) AS (
            SELECT src, src, NULL::INTEGER, 0, [src], false FROM starts
            UNION ALL
            SELECT w.start_id,
                   CASE WHEN list_contains(w.visited, n.dst) THEN w.cur ELSE n.dst END,
                   CASE WHEN list_contains(w.visited, n.dst) THEN w.last_seq ELSE n.seq END,
                   CASE WHEN list_contains(w.visited, n.dst) THEN w.hops ELSE w.hops + 1 END,
                   list_append(w.visited, n.dst),
                   list_contains(w.visited, n.dst)
            FROM w JOIN LATERAL (
                SELECT e.seq, e.dst FROM edges e
                WHERE e.src = w.cur AND (w.last_seq IS NULL OR e.seq > w.last_seq)
                ORDER BY e.seq, e.dst LIMIT 1
            ) n ON true
            WHERE NOT w.done
        )
        SELECT * FROM w
    )
    QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY len(visited) DESC) = 1
)
SELECT start_id, cur AS final_id, CAST(hops AS INTEGER) AS hops, last_seq AS last_sequence FROM walk
