-- Requests to fetch again, by user scope and by request scope.
WITH req AS (SELECT run_id, user_id, work_date, any_value(account) AS account, bool_or(coalesce(status = 200, false)) AS ok
             FROM day_responses WHERE attempt = 1 GROUP BY 1, 2, 3),
fu AS (SELECT DISTINCT run_id, user_id FROM req WHERE NOT ok)
SELECT 'user' AS scope, r.run_id, r.account, r.user_id, r.work_date FROM req r JOIN fu ON fu.run_id = r.run_id AND fu.user_id = r.user_id
UNION ALL
SELECT 'request', run_id, account, user_id, work_date FROM req WHERE NOT ok
