-- All tenants' latest runs in one queue, in which the tenants take turns.
WITH vu AS (SELECT account, user_id, row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)),
latest AS (SELECT * FROM fetch_runs QUALIFY row_number() OVER (PARTITION BY account ORDER BY as_of DESC, run_id DESC) = 1),
grid AS (SELECT run_id, account, user_id, as_of - CAST(o AS INTEGER) AS work_date, user_pos * num_days + o AS slot
    FROM (SELECT r.*, v.user_id, v.user_pos, unnest(range(0, greatest(r.num_days, 0))) AS o FROM latest r JOIN vu v ON r.account = v.account)),
queue AS (SELECT *, row_number() OVER (ORDER BY slot, encode(account)) - 1 AS position FROM grid)
SELECT run_id, user_id, work_date, account, position, CAST(10 * (position // 5 + 1) AS BIGINT) AS send_after_s FROM queue
