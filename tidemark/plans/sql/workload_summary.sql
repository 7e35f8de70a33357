-- Users, batches and requests per run.
WITH nu AS (SELECT account, count(DISTINCT "user".id) AS n_users FROM people GROUP BY 1)
SELECT r.run_id, r.account, coalesce(nu.n_users, 0) AS n_users, CAST(ceil(r.num_days / r.batch_size) AS INTEGER) AS batches_per_user,
       coalesce(nu.n_users, 0) * CAST(ceil(r.num_days / r.batch_size) AS BIGINT) AS n_batches,
       coalesce(nu.n_users, 0) * r.num_days AS n_requests, 4 AS n_snapshot_requests
FROM fetch_runs r LEFT JOIN nu ON nu.account = r.account
