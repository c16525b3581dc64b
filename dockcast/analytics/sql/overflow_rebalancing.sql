WITH parties AS (
    SELECT week, warehouse, utilization > 1.0 AS sends, abs(forecast - capacity) AS amount,
           sum(amount) OVER (PARTITION BY week, sends ORDER BY amount DESC, warehouse) AS stop
    FROM $current_loads
    WHERE utilization > 1.0 OR utilization < 0.7
)
SELECT week, s.warehouse AS sender, r.warehouse AS receiver,
       (least(s.stop, r.stop) - greatest(s.stop - s.amount, r.stop - r.amount))::BIGINT AS units
FROM parties s JOIN parties r USING (week)
WHERE s.sends AND NOT r.sends AND units > 0
