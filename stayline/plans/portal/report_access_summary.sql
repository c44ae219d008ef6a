-- uses: dashboard_request_outcomes
SELECT client_id, username, count(*) FILTER (outcome = 'shown') AS views,
    count(DISTINCT object_key) FILTER (outcome = 'shown') AS reports_viewed,
    min(requested_at) FILTER (outcome = 'shown') AS first_view_at,
    max(requested_at) FILTER (outcome = 'shown') AS last_view_at,
    count(*) FILTER (outcome = 'forbidden') AS refusals
FROM dashboard_request_outcomes JOIN distinct_requests USING (request_id, username)
WHERE client_id IS NOT NULL AND outcome <> 'sign_in'
GROUP BY client_id, username
