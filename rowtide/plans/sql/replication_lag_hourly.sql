WITH
-- include: _classified
,
lags AS (
    SELECT message_ts, epoch_us(message_ts) / 1000000.0 - "timestamp" AS lag FROM audit
    WHERE outcome IN ('inserted', 'updated', 'deleted', 'ignored') AND server_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT date_trunc('hour', message_ts AT TIME ZONE 'UTC') AS hour, count(*)::BIGINT AS changes,
       avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM lags GROUP BY 1
