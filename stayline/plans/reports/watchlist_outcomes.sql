-- uses: report_entries, membership_rectification
SELECT client_id, risk_level, count(*) AS entries, count(record_id) AS matched_entries,
    count(*) FILTER (cancelled_on BETWEEN report_date AND report_date + 29) AS cancelled_entries,
    cancelled_entries / nullif(matched_entries, 0) AS cancel_rate,
    coalesce(sum(fee) FILTER (cancelled_on BETWEEN report_date AND report_date + 29), 0) AS lost_monthly_fees
FROM report_entries LEFT JOIN membership_rectification USING (client_id, member_id)
WHERE risk_level IS NOT NULL AND report_date <= DATE '2026-05-02'
GROUP BY client_id, risk_level
