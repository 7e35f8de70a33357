-- Distinct users with an in-window success per account and date.
WITH cand AS (SELECT d.*, r.as_of FROM (SELECT DISTINCT * FROM day_responses) d JOIN fetch_runs r ON d.run_id = r.run_id
    WHERE d.status = 200 AND d.work_date <= r.as_of AND r.as_of - d.work_date < r.num_days)
SELECT account, work_date, count(DISTINCT user_id) AS n_users_ok FROM cand GROUP BY 1, 2
