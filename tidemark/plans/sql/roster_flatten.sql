-- Id text and display name of every element with an id.
SELECT roster_pos, account, "user".id AS user_id, CAST("user".id AS VARCHAR) AS user_key,
       CASE WHEN "user".first_name IS NULL AND "user".last_name IS NULL THEN NULL
            ELSE concat_ws(' ', "user".first_name, "user".last_name) END AS full_name
FROM people WHERE "user".id IS NOT NULL
