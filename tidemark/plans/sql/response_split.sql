-- Outcome classification of every distinct response.
SELECT DISTINCT response_id, run_id, user_id, work_date, attempt, status,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status = 200 THEN 'ok' ELSE 'http_error' END AS outcome, coalesce(status = 200, false) AS lands
FROM day_responses
