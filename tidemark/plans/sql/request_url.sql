-- Daily and snapshot request URLs of every run.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
grid AS (SELECT run_id, account, user_id, user_pos, as_of, num_days, base_url, batch_size, started_at, CAST(o AS INTEGER) AS day_offset, as_of - CAST(o AS INTEGER) AS work_date
    FROM (SELECT r.*, v.user_id, v.user_pos, unnest(range(0, greatest(r.num_days, 0))) AS o FROM fetch_runs r JOIN vu v ON r.account = v.account))
SELECT run_id, 'daily' AS kind, user_id, work_date,
       base_url || 'daily/' || CAST(dayofyear(work_date) AS VARCHAR) || '/' || CAST(year(work_date) AS VARCHAR) || '?slim=1&of_user=' || CAST(user_id AS VARCHAR) AS url
FROM grid
UNION ALL
SELECT run_id, k, CAST(NULL AS BIGINT), CAST(NULL AS DATE), base_url || k
FROM fetch_runs, (VALUES ('people'), ('projects'), ('tasks'), ('clients')) t(k)
