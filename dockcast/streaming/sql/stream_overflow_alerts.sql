-- Within one batch an alert cites the lowest revision of its severity.
SELECT warehouse, week, if(forecast / capacity > 1.1, 'critical_overflow', 'overflow') AS severity,
       capacity, revision_id, forecast
FROM forecasts JOIN capacities USING (warehouse)
WHERE week IS NOT NULL AND capacity > 0 AND forecast > capacity
QUALIFY row_number() OVER (PARTITION BY warehouse, week, severity ORDER BY revision_id) = 1
