WITH
-- include: _classified
,
sends AS (SELECT batch_name, Contract_ID, min(sent_at) AS sent_at FROM sent_batches GROUP BY 1, 2),
firsts AS (
    SELECT s.batch_name, s.Contract_ID, s.sent_at,
           (SELECT min(c.message_ts) FROM classified c
            WHERE c.outcome = 'inserted' AND c.Contract_ID = s.Contract_ID AND c.message_ts >= s.sent_at) AS arrived_at
    FROM sends s
)
SELECT batch_name, count(*)::BIGINT AS sent_ids, count(arrived_at)::BIGINT AS arrived_ids,
       avg((epoch_us(arrived_at) - epoch_us(sent_at)) / 1000000.0) AS mean_latency_seconds,
       max((epoch_us(arrived_at) - epoch_us(sent_at)) / 1000000.0) AS max_latency_seconds
FROM firsts GROUP BY batch_name
