-- Final landed table of the refresh stream: the same winners as the batch refresh.
WITH cand AS (SELECT d.*, r.as_of FROM (SELECT DISTINCT * FROM day_responses) d JOIN fetch_runs r ON d.run_id = r.run_id
    WHERE d.status = 200 AND d.work_date <= r.as_of AND r.as_of - d.work_date < r.num_days),
landed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account, user_id, work_date ORDER BY as_of DESC, run_id DESC, attempt DESC, response_id DESC) AS rn FROM cand) WHERE rn = 1)
SELECT account, user_id, work_date, run_id, attempt, body FROM landed
