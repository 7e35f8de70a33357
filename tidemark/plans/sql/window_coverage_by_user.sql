-- Per valid user: outcomes over the tenant's latest run window.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY as_of DESC, run_id DESC) AS rn FROM fetch_runs) WHERE rn = 1),
grid AS (SELECT run_id, account, user_id, as_of - CAST(o AS INTEGER) AS work_date
         FROM (SELECT lr.run_id, lr.account, lr.as_of, v.user_id, unnest(range(0, greatest(lr.num_days, 0))) AS o FROM lr JOIN vu v ON lr.account = v.account)),
fl AS (SELECT run_id, user_id, work_date, bool_or(coalesce(status = 200, false)) AS any_ok, bool_or(status IS NOT NULL) AS any_status
    FROM day_responses GROUP BY ALL),
g AS (SELECT g.*, CASE WHEN f.run_id IS NULL THEN 'missing' WHEN f.any_ok THEN 'ok' WHEN f.any_status THEN 'http_error' ELSE 'no_response' END AS outcome
      FROM grid g LEFT JOIN fl f ON g.run_id = f.run_id AND g.user_id = f.user_id AND g.work_date = f.work_date)
SELECT lr.account, lr.run_id, v.user_id, CAST(greatest(lr.num_days, 0) AS INTEGER) AS n_days,
       CAST(count_if(g.outcome = 'ok') AS INTEGER) AS n_ok, CAST(count_if(g.outcome = 'http_error') AS INTEGER) AS n_http_error,
       CAST(count_if(g.outcome = 'no_response') AS INTEGER) AS n_no_response, CAST(count_if(g.outcome = 'missing') AS INTEGER) AS n_missing,
       count_if(g.outcome = 'ok') = greatest(lr.num_days, 0) AS complete
FROM lr JOIN vu v ON lr.account = v.account
LEFT JOIN g ON g.run_id = lr.run_id AND g.user_id = v.user_id
GROUP BY lr.account, lr.run_id, v.user_id, lr.num_days
