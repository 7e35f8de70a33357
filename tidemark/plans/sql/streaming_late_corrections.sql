-- Points where a user-day document's successful body changed, in run order.
WITH cand AS (SELECT d.*, r.as_of FROM (SELECT DISTINCT * FROM day_responses) d JOIN fetch_runs r ON d.run_id = r.run_id
    WHERE d.status = 200 AND d.work_date <= r.as_of AND r.as_of - d.work_date < r.num_days),
o AS (SELECT *, lag(body) OVER w AS prev_body, lag(run_id) OVER w AS prev_run_id, row_number() OVER w AS pos
      FROM cand WINDOW w AS (PARTITION BY account, user_id, work_date ORDER BY as_of, run_id, attempt, response_id))
SELECT account, user_id, work_date, run_id, as_of, prev_run_id FROM o WHERE pos > 1 AND prev_body IS DISTINCT FROM body
