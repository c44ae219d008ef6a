-- uses: access_grants, report_documents
SELECT username, object_key, client_id, filename,
    coalesce(doc ->> '$.meta.report_name', client_id) AS report_name,
    coalesce(doc ->> '$.meta.snapshot_date', '—') AS snapshot_date,
    coalesce(doc ->> '$.meta.total_members', '—') AS total_members,
    report_date,
    (row_number() OVER (PARTITION BY username ORDER BY report_date NULLS LAST, object_key))::INTEGER AS card_no,
    (row_number() OVER (PARTITION BY username ORDER BY snapshot_date, object_key))::INTEGER AS text_card_no
FROM access_grants JOIN report_documents USING (client_id)
WHERE load_status = 'loaded'
