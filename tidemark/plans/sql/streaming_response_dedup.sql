-- The response log with each response exactly once.
SELECT DISTINCT response_id, run_id, account, user_id, work_date, url, attempt, status, body, requested_at, received_at FROM day_responses
