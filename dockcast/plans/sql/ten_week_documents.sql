-- Expects the one-row relation run (end_week).
WITH volumes AS (
    SELECT * FROM $scenarios_of_run WHERE (SELECT end_week FROM run) - week::BIGINT BETWEEN 0 AND 9
), featured AS $features_of_volumes
SELECT * FROM $documents_of_featured
