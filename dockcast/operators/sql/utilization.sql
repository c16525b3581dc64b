SELECT *, forecast::DOUBLE / nullif(capacity, 0) AS utilization
FROM $attach_capacity
