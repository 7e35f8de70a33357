-- Roster elements set aside: null ids and later copies of an id.
WITH f AS (SELECT account, "user".id AS user_id, min(roster_pos) AS first_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2)
SELECT roster_pos, account, CAST(NULL AS BIGINT) AS user_id, 'null_id' AS reason, CAST(NULL AS BIGINT) AS first_pos FROM people WHERE "user".id IS NULL
UNION ALL
SELECT p.roster_pos, p.account, p."user".id, 'repeated_id', f.first_pos FROM people p JOIN f ON f.account = p.account AND f.user_id = p."user".id
WHERE p.roster_pos > f.first_pos
