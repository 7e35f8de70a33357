-- Throttled day groups per run and user, newest first.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
grid AS (SELECT run_id, account, user_id, user_pos, as_of, num_days, base_url, batch_size, started_at, CAST(o AS INTEGER) AS day_offset, as_of - CAST(o AS INTEGER) AS work_date
    FROM (SELECT r.*, v.user_id, v.user_pos, unnest(range(0, greatest(r.num_days, 0))) AS o FROM fetch_runs r JOIN vu v ON r.account = v.account))
SELECT run_id, user_id, CAST(day_offset // batch_size AS INTEGER) AS batch_idx, min(work_date) AS first_date, max(work_date) AS last_date,
       CAST(count(*) AS INTEGER) AS n_days
FROM grid GROUP BY run_id, user_id, day_offset // batch_size
