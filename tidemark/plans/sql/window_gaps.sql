-- Maximal runs of dates without a landed document in the latest window, per user.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
cand AS (SELECT d.*, r.as_of FROM (SELECT DISTINCT * FROM day_responses) d JOIN fetch_runs r ON d.run_id = r.run_id
    WHERE d.status = 200 AND d.work_date <= r.as_of AND r.as_of - d.work_date < r.num_days),
landed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account, user_id, work_date ORDER BY as_of DESC, run_id DESC, attempt DESC, response_id DESC) AS rn FROM cand) WHERE rn = 1),
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY as_of DESC, run_id DESC) AS rn FROM fetch_runs) WHERE rn = 1),
g AS (SELECT account, user_id, as_of - CAST(o AS INTEGER) AS work_date FROM (SELECT lr.account, lr.as_of, v.user_id, unnest(range(0, greatest(lr.num_days, 0))) AS o FROM lr JOIN vu v ON lr.account = v.account)),
m AS (SELECT g.* FROM g WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.account = g.account AND l.user_id = g.user_id AND l.work_date = g.work_date)),
i AS (SELECT *, work_date - CAST(row_number() OVER (PARTITION BY account, user_id ORDER BY work_date) AS INTEGER) AS isl FROM m)
SELECT account, user_id, min(work_date) AS gap_start, max(work_date) AS gap_end, CAST(count(*) AS INTEGER) AS n_days FROM i GROUP BY account, user_id, isl
