-- Every watchlist entry of a readable report.
-- uses: report_documents
SELECT *, entry ->> 'member_id' AS member_id, entry ->> 'risk_level' AS risk_level,
    (entry ->> 'churn_probability')::DOUBLE AS score, (entry ->> 'membership_fee')::DOUBLE AS fee
FROM (
    SELECT object_key, client_id, report_date,
        generate_subscripts(doc -> '$.watchlist[*]', 1)::INTEGER AS entry_no, unnest(doc -> '$.watchlist[*]') AS entry
    FROM report_documents
)
