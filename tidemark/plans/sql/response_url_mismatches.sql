-- Responses whose URL differs from the planned URL of their run, user and date.
WITH d AS (SELECT DISTINCT response_id, run_id, account, user_id, work_date, url FROM day_responses)
SELECT d.response_id, d.run_id, d.account, d.user_id, d.work_date, d.url,
       r.base_url || 'daily/' || CAST(dayofyear(d.work_date) AS VARCHAR) || '/' || CAST(year(d.work_date) AS VARCHAR) || '?slim=1&of_user=' || CAST(d.user_id AS VARCHAR) AS expected_url
FROM d JOIN fetch_runs r ON r.run_id = d.run_id
WHERE d.url IS DISTINCT FROM (r.base_url || 'daily/' || CAST(dayofyear(d.work_date) AS VARCHAR) || '/' || CAST(year(d.work_date) AS VARCHAR) || '?slim=1&of_user=' || CAST(d.user_id AS VARCHAR))
