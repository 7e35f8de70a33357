-- The look-back dates of every run.
SELECT run_id, as_of - CAST(o AS INTEGER) AS work_date, CAST(o AS INTEGER) AS day_offset
FROM (SELECT run_id, as_of, unnest(range(0, greatest(num_days, 0))) AS o FROM fetch_runs)
