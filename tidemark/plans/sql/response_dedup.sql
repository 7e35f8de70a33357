-- Every distinct response once with its copy count.
SELECT response_id, any_value(run_id) AS run_id, any_value(account) AS account, any_value(user_id) AS user_id, any_value(work_date) AS work_date,
       any_value(url) AS url, any_value(attempt) AS attempt, any_value(status) AS status, any_value(body) AS body,
       any_value(requested_at) AS requested_at, any_value(received_at) AS received_at, count(*) AS n_copies
FROM day_responses GROUP BY response_id
