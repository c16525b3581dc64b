SELECT request_id, rank, id, warehouse, week, f.forecast, utilization, status
FROM $rank_hits
LEFT JOIN $current_forecasts f USING (warehouse, week)
LEFT JOIN $current_loads USING (warehouse, week)
