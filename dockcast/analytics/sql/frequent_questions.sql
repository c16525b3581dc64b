SELECT wording, count(*) AS n_requests
FROM (
    SELECT array_to_string(regexp_extract_all(lower(question), '[\p{L}\p{N}]+'), ' ') AS wording FROM $logged_requests
)
WHERE wording != ''
GROUP BY wording
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
