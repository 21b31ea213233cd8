-- Replays the winners of every version from scratch.
WITH stored AS (
  SELECT DISTINCT d.Contract_ID, d.version, d.sequence, d.event_number, d.deleted
  FROM replica_deltas d JOIN replica_commits c ON d.version = c.version AND d.attempt = c.attempt
), winners AS (
  SELECT c.version, s.deleted
  FROM replica_commits c JOIN stored s ON s.version <= c.version
  QUALIFY row_number() OVER (
    PARTITION BY c.version, s.Contract_ID
    ORDER BY s.sequence DESC NULLS LAST, s.event_number DESC NULLS LAST, s.version DESC) = 1
)
SELECT c.version, count(*) FILTER (WHERE NOT w.deleted) AS live_rows, count(*) FILTER (WHERE w.deleted) AS tombstones
FROM replica_commits c LEFT JOIN winners w ON w.version = c.version
GROUP BY c.version
