-- Per run: planned, answered and unplanned keys and repeated delivery rows.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
grid AS (SELECT run_id, account, user_id, user_pos, as_of, num_days, base_url, batch_size, started_at, CAST(o AS INTEGER) AS day_offset, as_of - CAST(o AS INTEGER) AS work_date
    FROM (SELECT r.*, v.user_id, v.user_pos, unnest(range(0, greatest(r.num_days, 0))) AS o FROM fetch_runs r JOIN vu v ON r.account = v.account)),
keys AS (SELECT DISTINCT run_id, user_id, work_date FROM day_responses),
ans AS (SELECT g.run_id, count(*) AS n_answered FROM grid g JOIN keys k ON g.run_id = k.run_id AND g.user_id = k.user_id AND g.work_date = k.work_date GROUP BY 1),
unp AS (SELECT k.run_id, count(*) AS n_unplanned FROM keys k
        WHERE NOT EXISTS (SELECT 1 FROM grid g WHERE g.run_id = k.run_id AND g.user_id = k.user_id AND g.work_date = k.work_date) GROUP BY 1),
dup AS (SELECT run_id, count(*) - count(DISTINCT response_id) AS n_duplicate_rows FROM day_responses GROUP BY 1),
pl AS (SELECT r.run_id, r.account, count(g.run_id) AS n_planned FROM fetch_runs r LEFT JOIN grid g ON r.run_id = g.run_id GROUP BY 1, 2)
SELECT pl.run_id, pl.account, pl.n_planned, coalesce(ans.n_answered, 0) AS n_answered,
       pl.n_planned - coalesce(ans.n_answered, 0) AS n_unanswered, coalesce(unp.n_unplanned, 0) AS n_unplanned,
       coalesce(dup.n_duplicate_rows, 0) AS n_duplicate_rows
FROM pl LEFT JOIN ans USING (run_id) LEFT JOIN unp USING (run_id) LEFT JOIN dup USING (run_id)
