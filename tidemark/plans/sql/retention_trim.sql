-- Current documents kept only inside the tenant's latest 60-day look-back.
WITH cand AS (SELECT d.*, r.as_of FROM (SELECT DISTINCT * FROM day_responses) d JOIN fetch_runs r ON d.run_id = r.run_id
    WHERE d.status = 200 AND d.work_date <= r.as_of AND r.as_of - d.work_date < r.num_days),
landed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account, user_id, work_date ORDER BY as_of DESC, run_id DESC, attempt DESC, response_id DESC) AS rn FROM cand) WHERE rn = 1),
lr AS (SELECT account, max(as_of) AS las FROM fetch_runs GROUP BY 1)
SELECT l.account, l.user_id, l.work_date, l.run_id, l.attempt, l.response_id, l.body
FROM landed l JOIN lr ON lr.account = l.account WHERE l.work_date <= lr.las AND lr.las - l.work_date < 60
