-- uses: arrived_files
SELECT *, false AS is_new FROM uploads
UNION ALL
SELECT (SELECT coalesce(max(upload_id), 0) FROM uploads) + row_number() OVER (ORDER BY uploaded_at, object_key),
    filename, client_name, 'PENDING', uploaded_at, true
FROM arrived_files ANTI JOIN uploads USING (client_name, filename)
