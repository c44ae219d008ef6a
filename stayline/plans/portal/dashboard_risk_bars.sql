-- uses: report_documents
SELECT object_key, risk_level, list_position(['CRITICAL', 'HIGH', 'ELEVATED', 'MONITOR'], risk_level) AS tier_no,
    members, round_even(members / sum(members) OVER (PARTITION BY object_key) * 100 * 10, 0) / 10 AS share_pct
FROM (
    SELECT object_key, unnest(json_keys(doc, '$.summary.risk_distribution')) AS risk_level,
        unnest(doc ->> '$.summary.risk_distribution.*')::BIGINT AS members
    FROM report_documents
)
QUALIFY tier_no IS NOT NULL AND members > 0
