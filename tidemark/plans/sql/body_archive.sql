-- Distinct bodies of successful responses.
SELECT min(response_id) AS first_response_id, body, octet_length(body) AS n_bytes, count(DISTINCT response_id) AS n_responses
FROM day_responses WHERE status = 200 AND body IS NOT NULL GROUP BY body
