-- Expects the relation featured, with the columns of the forecast table.
SELECT md5(concat_ws('|', doc_type, week, warehouse)) AS id, *
FROM (
    SELECT week, warehouse, 'warehouse' AS doc_type,
           format(
               E'Week {} - Warehouse {}\n\nForecasted inbound volume: {:,} units.\nCapacity: {:,} units.\n'
               || E'Utilization: {}.\n\nThis warehouse {}.{}',
               week, warehouse, forecast, capacity,
               coalesce(round_even(utilization * 100, 0)::BIGINT || '%', 'n/a'),
               CASE status WHEN 'critical_overflow' THEN 'is significantly over capacity'
                           WHEN 'overflow' THEN 'exceeds its capacity'
                           WHEN 'high' THEN 'is operating close to capacity'
                           ELSE 'is operating within capacity limits' END,
               CASE WHEN change_pct IS NULL THEN ''
                    WHEN change_pct > 0.2 THEN E'\n\nThere is a strong increase in inbound compared to last week.'
                    WHEN change_pct < -0.2 THEN E'\n\nThere is a significant decrease in inbound compared to last week.'
                    ELSE E'\n\nInbound volume is relatively stable compared to last week.' END
           ) AS text
    FROM featured
    UNION ALL
    SELECT week, NULL, 'network_summary',
           format(
               E'Week {} - Network Summary\n\nWarehouses over capacity:\n{}\n\nWarehouses near capacity:\n{}\n\n'
               || E'Underutilised warehouses:\n{}',
               week,
               if(len(over_capacity) = 0, 'None', array_to_string(over_capacity, ', ')),
               if(len(near_capacity) = 0, 'None', array_to_string(near_capacity, ', ')),
               if(len(underutilised) = 0, 'None', array_to_string(underutilised, ', '))
           )
    FROM $bands_of_featured
)
