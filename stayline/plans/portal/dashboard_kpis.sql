-- uses: report_documents
SELECT object_key,
    concat(coalesce(nullif(doc ->> '$.meta.client_name', ''), 'Demo Client'), ' Overview: ',
           doc ->> '$.meta.snapshot_date') AS heading,
    format('{:.1f}%', round_even((doc ->> '$.summary.churn_rate')::DOUBLE * 10, 0) / 10 + 0) AS churn_rate,
    format('£{:,.2f}', round_even((doc ->> '$.summary.total_short_term_var')::DOUBLE * 100, 0) / 100 + 0)
        AS monthly_at_risk,
    format('£{:,.2f}', round_even((doc ->> '$.summary.total_long_term_var')::DOUBLE * 100, 0) / 100 + 0)
        AS annual_exposure,
    format('£{:,.2f}', round_even((doc ->> '$.recovery_projection.annual_recovery')::DOUBLE * 100, 0) / 100 + 0)
        AS annual_recovery,
    format('£{:,.2f}', round_even((doc ->> '$.member_ltv.avg_ltv')::DOUBLE * 100, 0) / 100 + 0) AS avg_ltv,
    (doc ->> '$.summary.watchlist_count')::BIGINT AS watchlist_count,
    doc ->> '$.meta.pipeline_version' AS report_version,
    doc ->> '$.meta.generated_at' AS generated_at,
    (doc ->> '$.meta.total_members')::BIGINT AS total_members
FROM report_documents
WHERE load_status = 'loaded'
