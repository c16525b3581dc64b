SELECT request_id, rank, h.id, if(change_type = 'delete', 'deleted', 'outdated') AS reason, version,
       (epoch_us(asked_at) - epoch_us(committed_at)) // 1000000 AS lag_seconds
FROM $rank_hits h
JOIN $logged_requests USING (request_id)
JOIN kb_changes c ON c.id = h.id AND committed_at <= asked_at
QUALIFY row_number() OVER (PARTITION BY request_id, rank ORDER BY version DESC) = 1
    AND (change_type = 'delete' OR c.text IS DISTINCT FROM h.text)
