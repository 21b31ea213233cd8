WITH
-- include: _winners
,
sent AS (SELECT DISTINCT batch_name, Contract_ID FROM sent_batches)
SELECT batch_name, count(*)::BIGINT AS expected, count(r.Contract_ID)::BIGINT AS found,
       (count(*) - count(r.Contract_ID))::BIGINT AS missing
FROM sent LEFT JOIN replica r USING (Contract_ID)
GROUP BY batch_name
