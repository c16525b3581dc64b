WITH f AS $current_forecasts, judged AS (
    SELECT f.week, f.warehouse, f.forecast, median(h.forecast::DOUBLE) AS usual, mad(h.forecast::DOUBLE) AS spread
    FROM f JOIN f h ON h.warehouse = f.warehouse AND f.week::BIGINT - h.week BETWEEN 1 AND 10
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *, if(forecast > usual, 'spike', 'drop') AS kind
FROM judged
WHERE abs(forecast - usual) > greatest(5 * spread, usual / 5)
