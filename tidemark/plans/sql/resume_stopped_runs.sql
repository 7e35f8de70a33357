-- Planned requests of stopped runs that have no delivery yet.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
grid AS (SELECT run_id, account, user_id, user_pos, as_of, num_days, base_url, batch_size, started_at, CAST(o AS INTEGER) AS day_offset, as_of - CAST(o AS INTEGER) AS work_date
    FROM (SELECT r.*, v.user_id, v.user_pos, unnest(range(0, greatest(r.num_days, 0))) AS o FROM fetch_runs r JOIN vu v ON r.account = v.account))
SELECT g.run_id, g.account, g.user_id, g.work_date, CAST(year(g.work_date) AS INTEGER) AS year, CAST(dayofyear(g.work_date) AS INTEGER) AS day_of_year,
       g.base_url || 'daily/' || CAST(dayofyear(g.work_date) AS VARCHAR) || '/' || CAST(year(g.work_date) AS VARCHAR) || '?slim=1&of_user=' || CAST(g.user_id AS VARCHAR) AS url
FROM grid g JOIN fetch_runs r ON r.run_id = g.run_id
WHERE r.finished_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM day_responses d WHERE d.run_id = g.run_id AND d.user_id = g.user_id AND d.work_date = g.work_date)
