-- uses: feature_scaler_stats
SELECT row_id, client_id, churned,
    count(*) OVER (PARTITION BY client_id) / (2 * count(*) OVER (PARTITION BY client_id, churned)) AS class_weight,
    z[1] AS tenure_months_z,
    z[2] AS avg_monthly_visits_z,
    z[3] AS visits_last_30_days_z,
    z[4] AS visits_prev_30_days_z,
    z[5] AS contract_type_z,
    z[6] AS age_z,
    z[7] AS membership_fee_z,
    z[8] AS velocity_z
FROM (
    SELECT row_id, client_id, churned,
        list(round_even((value - mean_value) / scale_value * 1e4, 0) / 1e4 ORDER BY feature_no) AS z
    FROM member_feature_values JOIN feature_scaler_stats USING (client_id, feature, feature_no)
    WHERE labelled
    GROUP BY ALL
)
