WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY warehouse ORDER BY week) AS step FROM $current_loads
), carried AS (
    SELECT warehouse, step, 0::BIGINT AS backlog_in FROM series WHERE step = 1
    UNION ALL
    SELECT warehouse, step + 1, greatest(backlog_in + forecast - capacity, 0)
    FROM carried JOIN series USING (warehouse, step)
)
SELECT week, warehouse, forecast, backlog_in, least(capacity, backlog_in + forecast)::INT AS handled,
       backlog_in + forecast - handled AS backlog_out
FROM carried JOIN series USING (warehouse, step)
