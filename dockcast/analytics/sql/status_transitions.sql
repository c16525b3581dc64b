WITH l AS $current_loads
SELECT a.status AS from_status, b.status AS to_status, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS share
FROM l a JOIN l b ON b.warehouse = a.warehouse AND b.week = a.week::BIGINT + 1
GROUP BY a.status, b.status
