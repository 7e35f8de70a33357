-- Every roster element in roster order.
SELECT roster_pos, account, CAST(row_number() OVER (PARTITION BY account ORDER BY roster_pos) - 1 AS INTEGER) AS user_pos,
       "user".id AS id, "user".first_name AS first_name, "user".last_name AS last_name
FROM people
