-- Per run: planned requests by outcome, over every delivery of the run.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
grid AS (SELECT run_id, account, user_id, user_pos, as_of, num_days, base_url, batch_size, started_at, CAST(o AS INTEGER) AS day_offset, as_of - CAST(o AS INTEGER) AS work_date
    FROM (SELECT r.*, v.user_id, v.user_pos, unnest(range(0, greatest(r.num_days, 0))) AS o FROM fetch_runs r JOIN vu v ON r.account = v.account)),
fl AS (SELECT run_id, user_id, work_date, bool_or(coalesce(status = 200, false)) AS any_ok, bool_or(status IS NOT NULL) AS any_status
    FROM day_responses GROUP BY ALL),
g AS (SELECT g.run_id,
        CASE WHEN f.run_id IS NULL THEN 'missing' WHEN f.any_ok THEN 'ok' WHEN f.any_status THEN 'http_error' ELSE 'no_response' END AS outcome
      FROM grid g LEFT JOIN fl f ON g.run_id = f.run_id AND g.user_id = f.user_id AND g.work_date = f.work_date)
SELECT r.run_id, r.account, count(g.run_id) AS n_requested,
       count_if(g.outcome = 'ok') AS n_ok, count_if(g.outcome = 'http_error') AS n_http_error,
       count_if(g.outcome = 'no_response') AS n_no_response, count_if(g.outcome = 'missing') AS n_missing,
       count(g.run_id) = count_if(g.outcome = 'ok') AS all_ok, count_if(g.outcome = 'http_error') = 0 AS legacy_ok
FROM fetch_runs r LEFT JOIN g ON r.run_id = g.run_id
GROUP BY r.run_id, r.account
