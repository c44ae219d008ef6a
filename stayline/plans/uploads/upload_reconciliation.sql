WITH logged AS (
    SELECT client_name || '/raw/' || filename AS object_key, count(*) AS n, max(upload_id) AS last_upload_id,
        last(status ORDER BY upload_id) AS last_status
    FROM uploads
    GROUP BY ALL
)
SELECT object_key,
    CASE WHEN csv_text IS NULL THEN 'file_missing' WHEN n IS NULL THEN 'unlogged'
         WHEN n > 1 THEN 'overwritten' ELSE 'ok' END AS finding,
    coalesce(n, 0) AS log_rows, last_upload_id, last_status, strlen(csv_text) AS file_bytes
FROM raw_files FULL JOIN logged USING (object_key)
