-- Calendar year and 1-based day of year of each requested date.
SELECT DISTINCT work_date, CAST(year(work_date) AS INTEGER) AS year, CAST(dayofyear(work_date) AS INTEGER) AS day_of_year FROM day_responses
