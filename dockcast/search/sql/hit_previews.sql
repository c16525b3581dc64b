SELECT request_id, rank, id, replace(coalesce(text, ''), E'\n', ' ') AS one_line,
       left(coalesce(text, ''), 100) AS preview_100, left(coalesce(text, ''), 200) AS preview_200
FROM $rank_hits
