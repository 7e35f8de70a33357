-- Planned requests landed by their first pull: attempt-1 successes, greatest response_id on a tie.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
grid AS (SELECT run_id, account, user_id, user_pos, as_of, num_days, CAST(o AS INTEGER) AS day_offset, as_of - CAST(o AS INTEGER) AS work_date
    FROM (SELECT r.*, v.user_id, v.user_pos, unnest(range(0, greatest(r.num_days, 0))) AS o FROM fetch_runs r JOIN vu v ON r.account = v.account)),
ok AS (SELECT run_id, user_id, work_date, arg_max(body, response_id) AS body
       FROM (SELECT DISTINCT * FROM day_responses WHERE attempt = 1 AND status = 200) GROUP BY ALL)
SELECT g.run_id, g.account, g.user_id, g.work_date, CAST(g.user_pos AS BIGINT) * g.num_days + g.day_offset AS slot, ok.body
FROM grid g JOIN ok ON ok.run_id = g.run_id AND ok.user_id = g.user_id AND ok.work_date = g.work_date
