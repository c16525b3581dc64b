WITH checked AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY revision_id) > 1 THEN 'repeated'
                   WHEN warehouse IS NULL THEN 'no_warehouse'
                   WHEN week IS NULL THEN 'no_week'
                   WHEN forecast IS NULL OR forecast < 0 THEN 'bad_forecast' END AS defect
    FROM forecasts
), judged AS (
    SELECT warehouse,
           CASE WHEN defect IS NOT NULL THEN defect
                WHEN revision_id < max(revision_id) OVER (PARTITION BY warehouse, week, defect) THEN 'superseded'
                WHEN capacity >= 0 THEN 'used'
                ELSE 'no_capacity' END AS outcome
    FROM checked LEFT JOIN capacities USING (warehouse)
)
SELECT outcome, count(*) AS n_rows, count(DISTINCT warehouse) AS n_warehouses FROM judged GROUP BY outcome
