WITH run AS (SELECT 52 AS end_week)
SELECT * FROM $scenarios_of_run
