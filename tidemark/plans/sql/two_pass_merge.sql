-- First and second full pulls overlaid per request.
WITH d AS (SELECT DISTINCT * FROM day_responses WHERE attempt IN (1, 2)),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, user_id, work_date ORDER BY coalesce(status = 200, false) DESC, attempt DESC, response_id DESC) AS rn,
             count(DISTINCT attempt) OVER (PARTITION BY run_id, user_id, work_date) AS passes FROM d)
SELECT run_id, user_id, work_date, attempt, status,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status = 200 THEN 'ok' ELSE 'http_error' END AS outcome, body, CAST(passes AS INTEGER) AS passes
FROM r WHERE rn = 1
