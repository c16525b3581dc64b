-- Expects the relation texts, with the columns of the knowledge base.
SELECT *
FROM texts LEFT JOIN (SELECT id, list(slot ORDER BY slot) AS slots FROM $weights_of_texts GROUP BY id) USING (id)
