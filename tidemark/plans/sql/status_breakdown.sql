-- Distinct responses and delivery rows per run, attempt and status.
WITH per AS (SELECT run_id, attempt, status, any_value(account) AS account, count(DISTINCT response_id) AS n, count(*) AS n_rows
             FROM day_responses GROUP BY run_id, attempt, status)
SELECT run_id, attempt, status, account, n, n_rows, n / sum(n) OVER (PARTITION BY run_id, attempt) AS share FROM per
