WITH asked AS (SELECT * FROM questions)
SELECT * FROM $hits_of_asked
