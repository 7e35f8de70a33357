-- Responses more than an hour late and whether the next run had started.
WITH d AS (SELECT DISTINCT response_id, run_id, account, user_id, work_date, requested_at, received_at FROM day_responses WHERE received_at IS NOT NULL),
nx AS (SELECT run_id, lead(started_at) OVER (PARTITION BY account ORDER BY as_of, run_id) AS next_started FROM fetch_runs)
SELECT d.response_id, d.run_id, d.account, d.user_id, d.work_date,
       (epoch_us(d.received_at) - epoch_us(d.requested_at)) / 1e6 AS delay_s,
       coalesce(d.received_at > nx.next_started, false) AS arrived_after_next_run
FROM d LEFT JOIN nx ON nx.run_id = d.run_id
WHERE (epoch_us(d.received_at) - epoch_us(d.requested_at)) / 1e6 > 3600
