-- uses: client_churn_profile, member_lifetime_value, watchlist, watchlist_summary, recovery_projection, macro_drivers
SELECT client_id, client_id || '/payloads/results_01_06_2026.json' AS report_key,
    'June 01, 2026 Churn Report' AS report_name, '01/06/2026' AS snapshot_date,
    '2026-06-01T00:00:00' AS generated_at, 'Logistic_Regression' AS model_type,
    total_members, total_long_term_var, annual_recovery, avg_ltv, watchlist_count AS watchlist_entries,
    member_id AS first_member_id, feature AS first_macro_driver
FROM watchlist_summary
JOIN recovery_projection USING (client_id, watchlist_count)
JOIN client_churn_profile USING (client_id)
JOIN member_lifetime_value USING (client_id)
LEFT JOIN (SELECT client_id, member_id FROM watchlist WHERE list_rank = 1) USING (client_id)
LEFT JOIN (SELECT client_id, feature FROM macro_drivers WHERE macro_rank = 1) USING (client_id)
