-- uses: distinct_requests
WITH authorised AS (
    SELECT distinct_requests.* FROM distinct_requests JOIN portal_users USING (username) WHERE user_role = 'admin'
), last_updates AS (
    SELECT upload_id, new_status, requested_at, count(*) OVER (PARTITION BY upload_id) AS n
    FROM authorised
    WHERE route = 'update' AND new_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT upload_id, filename, client_name, coalesce(new_status, status) AS status, uploaded_at,
    coalesce(n, 0) AS updates, requested_at AS changed_at
FROM uploads
LEFT JOIN last_updates USING (upload_id)
ANTI JOIN (SELECT upload_id FROM authorised WHERE route = 'delete') USING (upload_id)
