SELECT asked_at::DATE AS asked_on, count(DISTINCT request_id) AS n_requests, count(rank) AS n_hits,
       count(DISTINCT id) AS distinct_documents, count(DISTINCT warehouse) AS distinct_warehouses
FROM $logged_requests LEFT JOIN $rank_hits USING (request_id)
GROUP BY asked_on
