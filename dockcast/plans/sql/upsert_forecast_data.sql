WITH volumes AS (
    SELECT warehouse, week, arg_max(forecast, revision_id) AS forecast
    FROM forecasts
    WHERE issued_at < TIMESTAMP '2026-11-02' AND week IS NOT NULL AND forecasts.forecast >= 0
    GROUP BY warehouse, week
), first_store AS $features_of_volumes
SELECT n.*, CASE WHEN o.forecast IS NULL THEN 'inserted'
                 WHEN o.forecast != n.forecast OR o.prev_forecast IS DISTINCT FROM n.prev_forecast THEN 'updated'
                 ELSE 'unchanged' END AS merge_action
FROM $forecast_features n LEFT JOIN first_store o ON o.warehouse = n.warehouse AND o.week = n.week
