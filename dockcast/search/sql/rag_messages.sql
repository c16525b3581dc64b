SELECT request_id, unnest([1, 2]) AS turn, unnest(['system', 'user']) AS role,
       unnest(['You are a helpful AI assistant that helps users interpret planning data.', message]) AS content
FROM (SELECT *, $user_message AS message FROM $build_context JOIN $logged_requests USING (request_id))
WHERE question IS NOT NULL
