SELECT w.week::INT AS week, (w.week - 52)::INT AS week_offset, count(warehouse) AS n_warehouses
FROM range(43, 53) w(week) LEFT JOIN $current_forecasts f USING (week)
GROUP BY w.week
