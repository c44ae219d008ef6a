-- uses: report_documents
SELECT object_key, client_id, filename, load_status,
    doc ->> '$.meta.pipeline_version' AS report_version,
    report_date,
    (doc ->> '$.summary.avg_risk_score')::DOUBLE AS avg_risk_score,
    doc ->> '$.model.winner' AS winner,
    json_array_length(doc ->> '$.watchlist')::INTEGER AS watchlist_entries,
    json_array_length(doc ->> '$.summary.macro_drivers')::INTEGER AS macro_entries
FROM report_documents
