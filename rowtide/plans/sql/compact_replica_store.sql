SELECT Contract_ID, deleted, sequence, event_number, Product_IDs, Service_IDs, ContractInfoAssets,
       ContractOperations, Channels, ApplicableLocation, Tags
FROM (
  SELECT d.*, row_number() OVER (
    PARTITION BY d.Contract_ID
    ORDER BY d.sequence DESC NULLS LAST, d.event_number DESC NULLS LAST, d.version DESC) AS place
  FROM replica_deltas d
  WHERE (d.version, d.attempt) IN (SELECT (version, attempt) FROM replica_commits)
)
WHERE place = 1 AND (NOT deleted OR coalesce(sequence >= 704800000, false))
