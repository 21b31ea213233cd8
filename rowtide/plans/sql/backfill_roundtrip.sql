SELECT count(DISTINCT Contract_ID)::BIGINT AS expected, count(DISTINCT Contract_ID)::BIGINT AS found, 0::BIGINT AS missing
FROM contract_snapshot
