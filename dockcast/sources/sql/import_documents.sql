WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS j
    FROM document_imports
), typed AS (
    SELECT import_id, j IS NULL AS rejected,
           if(json_type(j, 'id') = 'VARCHAR', nullif(j ->> 'id', ''), NULL) AS given_id,
           coalesce(given_id, concat_ws('-', 'import', import_id, md5(payload))) AS stored_id,
           CASE WHEN json_type(j, 'week') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(j ->> 'week', ' *-?[0-9]+(\.[0-9]+)? *')
                THEN try_cast(j ->> 'week' AS DOUBLE) END AS number,
           if(json_type(j, 'warehouse') = 'VARCHAR', j ->> 'warehouse', NULL) AS warehouse,
           if(json_type(j, 'doc_type') = 'VARCHAR', j ->> 'doc_type', NULL) AS doc_type,
           if(json_type(j, 'text') = 'VARCHAR', j ->> 'text', NULL) AS text
    FROM parsed
)
SELECT import_id,
       CASE WHEN rejected THEN 'rejected'
            WHEN import_id < max(import_id) OVER (PARTITION BY stored_id) THEN 'superseded'
            ELSE 'loaded' END AS outcome,
       given_id, if(outcome = 'loaded', stored_id, NULL) AS id,
       if(number = floor(number), try_cast(number AS INT), NULL) AS week, warehouse, doc_type, text
FROM typed
