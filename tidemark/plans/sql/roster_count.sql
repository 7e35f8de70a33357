-- Roster elements, null ids, distinct ids and extra copies per account.
SELECT account, count(*) AS n_elements, count(*) - count("user".id) AS n_null_ids, count(DISTINCT "user".id) AS n_users,
       count("user".id) - count(DISTINCT "user".id) AS n_repeated
FROM people GROUP BY account
