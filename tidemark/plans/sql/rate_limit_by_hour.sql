-- Requests and 429 answers per account and UTC hour of request.
WITH d AS (SELECT DISTINCT response_id, account, requested_at, status FROM day_responses)
SELECT account, date_trunc('hour', requested_at) AS hour, count(*) AS n_requests, count_if(status = 429) AS n_429,
       count_if(status = 429) / count(*) AS share_429
FROM d GROUP BY 1, 2
