-- Per account and window date: current roster users with a landed document.
WITH cand AS (SELECT d.*, r.as_of FROM (SELECT DISTINCT * FROM day_responses) d JOIN fetch_runs r ON d.run_id = r.run_id
    WHERE d.status = 200 AND d.work_date <= r.as_of AND r.as_of - d.work_date < r.num_days),
landed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account, user_id, work_date ORDER BY as_of DESC, run_id DESC, attempt DESC, response_id DESC) AS rn FROM cand) WHERE rn = 1),
ids AS (SELECT DISTINCT account, "user".id AS user_id FROM people WHERE "user".id IS NOT NULL),
nu AS (SELECT account, count(*) AS n_users FROM ids GROUP BY 1),
dates AS (SELECT DISTINCT account, as_of - CAST(o AS INTEGER) AS work_date FROM (SELECT account, as_of, unnest(range(0, greatest(num_days, 0))) AS o FROM fetch_runs)),
nl AS (SELECT l.account, l.work_date, count(*) AS n_landed FROM landed l JOIN ids ON ids.account = l.account AND ids.user_id = l.user_id GROUP BY 1, 2)
SELECT d.account, d.work_date, coalesce(nu.n_users, 0) AS n_users, coalesce(nl.n_landed, 0) AS n_landed,
       CASE WHEN coalesce(nu.n_users, 0) > 0 THEN coalesce(nl.n_landed, 0) / nu.n_users END AS share
FROM dates d LEFT JOIN nu ON nu.account = d.account LEFT JOIN nl ON nl.account = d.account AND nl.work_date = d.work_date
