WITH matched AS (
    SELECT line_id, file_name,
           regexp_extract(
               line, '\A(("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*))\z',
               ['whole', 'a', 'b', 'c']
           ) AS m
    FROM forecast_uploads
    WHERE line != '' AND line != 'week,warehouse,forecast'
), unquoted AS (
    SELECT line_id, file_name,
           if(m.whole = '', NULL, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN [m.a, m.b, m.c]]) AS fields
    FROM matched
)
SELECT line_id, file_name, fields[2] AS warehouse,
       [if(regexp_full_match(f, ' *-?[0-9]+(\.[0-9]+)? *'), try_cast(f AS DECIMAL(38, 18)), NULL)
        FOR f IN fields] AS numbers
FROM unquoted
