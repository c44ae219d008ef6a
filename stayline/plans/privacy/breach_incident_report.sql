-- uses: dashboard_request_outcomes, report_entries
SELECT listed.client_id, member_id, count(*) AS views, count(DISTINCT object_key) AS reports,
    count(DISTINCT username) AS accounts, min(requested_at) AS first_exposed_at, max(requested_at) AS last_exposed_at
FROM dashboard_request_outcomes
JOIN distinct_requests USING (request_id, username)
JOIN (SELECT DISTINCT object_key, client_id, member_id FROM report_entries) AS listed USING (object_key)
WHERE outcome = 'shown' AND member_id IS NOT NULL
    AND requested_at >= TIMESTAMP '2026-05-01' AND requested_at < TIMESTAMP '2026-06-01'
GROUP BY listed.client_id, member_id
