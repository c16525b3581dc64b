WITH cells AS (
    SELECT warehouse, week, capacity, count(DISTINCT revision_id) AS n,
           first(forecast ORDER BY revision_id) AS initial, last(forecast ORDER BY revision_id) AS latest
    FROM forecasts JOIN capacities USING (warehouse)
    WHERE week IS NOT NULL AND forecast >= 0 AND capacity > 0
    GROUP BY ALL
)
SELECT warehouse, count(*) AS n_weeks, sum(n)::BIGINT AS n_revisions,
       count(*) FILTER (latest != initial) AS weeks_changed,
       sum(abs(latest - initial)) / nullif(sum(initial), 0) AS drift,
       sum(latest - initial) / nullif(sum(initial), 0) AS bias,
       count(*) FILTER ((initial > capacity) != (latest > capacity)) AS verdict_flips
FROM cells
GROUP BY warehouse
