-- Outcome counts of distinct responses per run and attempt.
SELECT run_id, attempt, count(*) AS n_delivered, count_if(status = 200) AS n_ok, count_if(status IS NOT NULL AND status <> 200) AS n_http_error,
       count_if(status IS NULL) AS n_no_response
FROM (SELECT DISTINCT response_id, run_id, attempt, status FROM day_responses) GROUP BY run_id, attempt
