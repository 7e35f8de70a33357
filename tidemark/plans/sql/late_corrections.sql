-- Corrections of day documents counted by age in days at first sight.
WITH cand AS (SELECT d.*, r.as_of FROM (SELECT DISTINCT * FROM day_responses) d JOIN fetch_runs r ON d.run_id = r.run_id
    WHERE d.status = 200 AND d.work_date <= r.as_of AND r.as_of - d.work_date < r.num_days),
o AS (SELECT *, lag(body) OVER w AS prev, row_number() OVER w AS pos FROM cand WINDOW w AS (PARTITION BY account, user_id, work_date ORDER BY as_of, run_id, attempt, response_id)),
v AS (SELECT *, sum(CASE WHEN pos = 1 OR prev IS DISTINCT FROM body THEN 1 ELSE 0 END) OVER (PARTITION BY account, user_id, work_date ORDER BY as_of, run_id, attempt, response_id ROWS UNBOUNDED PRECEDING) AS version FROM o),
agg AS (SELECT account, user_id, work_date, version, min(as_of) AS first_as_of FROM v GROUP BY ALL)
SELECT account, CAST(first_as_of - work_date AS INTEGER) AS age_days, count(*) AS n_corrections, count(DISTINCT (user_id, work_date)) AS n_keys
FROM agg WHERE version > 1 GROUP BY 1, 2
