-- Longest streak of consecutive failing runs per valid user.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
grid AS (SELECT run_id, account, user_id, user_pos, as_of, num_days, base_url, batch_size, started_at, CAST(o AS INTEGER) AS day_offset, as_of - CAST(o AS INTEGER) AS work_date
    FROM (SELECT r.*, v.user_id, v.user_pos, unnest(range(0, greatest(r.num_days, 0))) AS o FROM fetch_runs r JOIN vu v ON r.account = v.account)),
fl AS (SELECT run_id, user_id, work_date, bool_or(coalesce(status = 200, false)) AS any_ok, bool_or(status IS NOT NULL) AS any_status
    FROM day_responses GROUP BY ALL),
ru AS (SELECT r.run_id, r.account, r.as_of, v.user_id, row_number() OVER (PARTITION BY r.account, v.user_id ORDER BY r.as_of, r.run_id) AS seq
       FROM fetch_runs r JOIN vu v ON r.account = v.account),
okc AS (SELECT g.run_id, g.user_id, count(*) AS n_ok FROM grid g JOIN fl f ON g.run_id = f.run_id AND g.user_id = f.user_id AND g.work_date = f.work_date
        WHERE f.any_ok GROUP BY 1, 2),
st AS (SELECT ru.*, coalesce(okc.n_ok, 0) < greatest(r.num_days, 0) AS failing FROM ru JOIN fetch_runs r ON r.run_id = ru.run_id
       LEFT JOIN okc ON okc.run_id = ru.run_id AND okc.user_id = ru.user_id),
f AS (SELECT *, seq - row_number() OVER (PARTITION BY account, user_id ORDER BY seq) AS isl FROM st WHERE failing),
isl AS (SELECT account, user_id, isl, count(*) AS len FROM f GROUP BY ALL),
nr AS (SELECT account, count(*) AS n_runs FROM fetch_runs GROUP BY 1)
SELECT f.account, f.user_id, CAST(any_value(nr.n_runs) AS INTEGER) AS n_runs, CAST(count(*) AS INTEGER) AS n_failing_runs,
       CAST((SELECT max(len) FROM isl WHERE isl.account = f.account AND isl.user_id = f.user_id) AS INTEGER) AS longest_streak,
       max(f.as_of) AS last_failing_as_of
FROM f JOIN nr ON nr.account = f.account GROUP BY f.account, f.user_id
