-- Successive distinct successful bodies per account, user and date.
WITH cand AS (SELECT d.*, r.as_of FROM (SELECT DISTINCT * FROM day_responses) d JOIN fetch_runs r ON d.run_id = r.run_id
    WHERE d.status = 200 AND d.work_date <= r.as_of AND r.as_of - d.work_date < r.num_days),
o AS (SELECT *, lag(body) OVER w AS prev, row_number() OVER w AS pos FROM cand WINDOW w AS (PARTITION BY account, user_id, work_date ORDER BY as_of, run_id, attempt, response_id)),
v AS (SELECT *, sum(CASE WHEN pos = 1 OR prev IS DISTINCT FROM body THEN 1 ELSE 0 END) OVER (PARTITION BY account, user_id, work_date ORDER BY as_of, run_id, attempt, response_id ROWS UNBOUNDED PRECEDING) AS version FROM o),
agg AS (SELECT account, user_id, work_date, CAST(version AS INTEGER) AS version, arg_min(run_id, (as_of, run_id, attempt, response_id)) AS first_run_id,
        min(as_of) AS first_as_of, max(as_of) AS last_as_of, CAST(octet_length(any_value(body)) AS INTEGER) AS n_bytes FROM v GROUP BY ALL)
SELECT account, user_id, work_date, version, first_run_id, first_as_of, last_as_of,
       lead(first_as_of) OVER (PARTITION BY account, user_id, work_date ORDER BY version) AS superseded_as_of, n_bytes FROM agg
