-- uses: report_documents
SELECT client_id, count(*) OVER (PARTITION BY client_id) AS reports, object_key, report_date,
    coalesce(doc ->> '$.meta.report_name', client_id) AS report_name,
    (doc ->> '$.meta.total_members')::BIGINT AS total_members
FROM report_documents
WHERE load_status = 'loaded'
QUALIFY row_number() OVER (
    PARTITION BY client_id ORDER BY report_date DESC NULLS LAST, modified_at DESC, object_key DESC) = 1
