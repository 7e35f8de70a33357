-- Exact latency statistics per account and status class; percentiles are the value of rank ceil(q * n).
WITH d AS (SELECT DISTINCT response_id, account, status, (epoch_us(received_at) - epoch_us(requested_at)) / 1000.0 AS ms
           FROM day_responses WHERE received_at IS NOT NULL),
c AS (SELECT account, CAST(status // 100 AS VARCHAR) || 'xx' AS status_class, ms FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY account, status_class ORDER BY ms) AS rk, count(*) OVER (PARTITION BY account, status_class) AS n FROM c)
SELECT account, status_class, any_value(n) AS n, min(ms) AS min_ms, avg(ms) AS mean_ms, max(ms) AS max_ms,
       max(CASE WHEN rk = greatest(1, (50 * n + 99) // 100) THEN ms END) AS p50_ms,
       max(CASE WHEN rk = greatest(1, (99 * n + 99) // 100) THEN ms END) AS p99_ms
FROM r GROUP BY account, status_class
