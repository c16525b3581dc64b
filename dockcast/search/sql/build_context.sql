WITH found AS (SELECT request_id AS query_id, * FROM $rank_hits)
SELECT request_id, coalesce(n_hits, 0) AS n_hits, coalesce(context, '') AS context
FROM $logged_requests LEFT JOIN $context_of_hits ON query_id = request_id
