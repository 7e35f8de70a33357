-- Outcome of each planned request after up to three rounds of retries.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
grid AS (SELECT run_id, account, user_id, user_pos, as_of, num_days, base_url, batch_size, started_at, CAST(o AS INTEGER) AS day_offset, as_of - CAST(o AS INTEGER) AS work_date
    FROM (SELECT r.*, v.user_id, v.user_pos, unnest(range(0, greatest(r.num_days, 0))) AS o FROM fetch_runs r JOIN vu v ON r.account = v.account)),
rr AS (SELECT run_id, user_id, work_date, attempt,
              CASE WHEN bool_or(coalesce(status = 200, false)) THEN 'ok' WHEN bool_or(status IS NOT NULL) THEN 'http_error' ELSE 'no_response' END AS res
       FROM day_responses WHERE attempt BETWEEN 1 AND 3 GROUP BY ALL),
firstok AS (SELECT run_id, user_id, work_date, min(attempt) AS first_ok_round FROM rr WHERE res = 'ok' GROUP BY ALL),
taken AS (SELECT rr.*, f.first_ok_round FROM rr LEFT JOIN firstok f USING (run_id, user_id, work_date)
          WHERE f.first_ok_round IS NULL OR rr.attempt <= f.first_ok_round),
fin AS (SELECT run_id, user_id, work_date, any_value(first_ok_round) AS first_ok_round, count(*) AS rounds_used, arg_max(res, attempt) AS final_outcome FROM taken GROUP BY ALL)
SELECT g.run_id, g.user_id, g.work_date, CAST(fin.first_ok_round AS INTEGER) AS first_ok_round, CAST(coalesce(fin.rounds_used, 0) AS INTEGER) AS rounds_used,
       coalesce(fin.final_outcome, 'missing') AS final_outcome
FROM grid g LEFT JOIN fin ON fin.run_id = g.run_id AND fin.user_id = g.user_id AND fin.work_date = g.work_date
