SELECT week, warehouse, utilization,
       CASE WHEN utilization > 1.0 THEN 'over' WHEN utilization > 0.9 THEN 'near' ELSE 'under' END AS band,
       trend
FROM $utilization JOIN $classify_trend USING (week, warehouse)
WHERE utilization NOT BETWEEN 0.7 AND 0.9
