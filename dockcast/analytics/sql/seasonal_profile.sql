SELECT if(tier IN ('large', 'medium'), tier, 'small') AS tier, (week % 52 + 103) % 52 + 1 AS week_of_year,
       count(*) AS n_forecasts, avg(forecast / mean) AS seasonal_index
FROM (SELECT *, avg(forecast) OVER (PARTITION BY warehouse) AS mean FROM $current_forecasts)
JOIN warehouses USING (warehouse)
WHERE mean > 0
GROUP BY 1, 2
