-- uses: upload_review_merge
WITH final AS (SELECT upload_id, coalesce(upper(status) = 'LIVE', false) AS live FROM upload_review_merge)
SELECT client_name, count(*) FILTER (live) AS live_uploads, count(*) FILTER (NOT live) AS waiting_uploads,
    count(*) FILTER (live IS NULL) AS deleted_uploads, min(uploaded_at) FILTER (NOT live) AS oldest_waiting_at
FROM uploads LEFT JOIN final USING (upload_id)
GROUP BY client_name
