SELECT request_id, rank::INT AS rank,
       CASE WHEN json_type(hit, '$[5]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (hit ->> 5)::DOUBLE END AS score,
       if(json_type(hit, '$[0]') = 'VARCHAR', hit ->> 0, NULL) AS id,
       if(json_type(hit, '$[1]') = 'VARCHAR', hit ->> 1, NULL) AS text,
       if(json_type(hit, '$[2]') = 'VARCHAR', hit ->> 2, NULL) AS warehouse,
       CASE WHEN json_type(hit, '$[3]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN if((hit ->> 3)::DOUBLE % 1 = 0, try_cast((hit ->> 3)::DOUBLE AS INT), NULL) END AS week,
       if(json_type(hit, '$[4]') = 'VARCHAR', hit ->> 4, NULL) AS doc_type
FROM (SELECT request_id, generate_subscripts(hits, 1) AS rank, unnest(hits) AS hit FROM $logged_requests)
