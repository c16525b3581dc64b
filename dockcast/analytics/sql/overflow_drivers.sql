SELECT week, warehouse, forecast, forecast - capacity AS excess_units, usual - capacity AS structural_units,
       base_forecast - usual AS swing_units, forecast - base_forecast AS scenario_units,
       CASE WHEN structural_units >= swing_units AND structural_units >= scenario_units THEN 'structural'
            WHEN swing_units >= scenario_units THEN 'swing'
            ELSE 'scenario' END AS driver
FROM $apply_scenarios
JOIN capacities USING (warehouse)
JOIN (SELECT warehouse, median(forecast::DOUBLE) AS usual FROM $current_forecasts GROUP BY warehouse) USING (warehouse)
WHERE capacity > 0 AND forecast > capacity
