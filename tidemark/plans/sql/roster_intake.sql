-- One clean planning row per tenant and user id.
WITH vu AS (SELECT account, user_id, roster_pos, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos
    FROM (SELECT account, "user".id AS user_id, min(roster_pos) AS roster_pos FROM people WHERE "user".id IS NOT NULL GROUP BY 1, 2))
SELECT v.account, v.user_pos, v.user_id, CAST(v.user_id AS VARCHAR) AS user_key,
       CASE WHEN p."user".first_name IS NULL AND p."user".last_name IS NULL THEN NULL
            ELSE concat_ws(' ', p."user".first_name, p."user".last_name) END AS full_name,
       p."user".email AS email, p."user".is_active AS is_active
FROM vu v JOIN people p ON p.roster_pos = v.roster_pos
