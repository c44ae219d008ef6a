-- uses: distinct_requests, report_documents
SELECT request_id, asked.username, asked.object_key,
    CASE WHEN portal_users.username IS NULL THEN 'sign_in'
         WHEN list_contains(client_ids, asked.client_id) IS NOT true THEN 'forbidden'
         WHEN doc IS NULL THEN 'not_found'
         ELSE 'shown' END AS outcome,
    if(outcome = 'shown', (doc ->> '$.meta.total_members')::BIGINT, NULL) AS total_members
FROM (SELECT *, client_id || '/payloads/' || filename AS object_key FROM distinct_requests) AS asked
LEFT JOIN portal_users USING (username)
LEFT JOIN report_documents USING (object_key)
WHERE route = 'dashboard'
