SELECT date_trunc('hour', asked_at) AS hour_start, count(*) AS n_requests, count(*) FILTER (failed) AS n_failed,
       count(*) FILTER (NOT failed AND len(hits) = 0) AS n_empty, sum(len(hits))::BIGINT AS n_hits
FROM $logged_requests
GROUP BY hour_start
