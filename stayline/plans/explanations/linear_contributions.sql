-- uses: scored_rows, feature_contributions
SELECT row_id, client_id,
    round_even(avg(scored_rows.margin) OVER (PARTITION BY client_id) * 1e4, 0) / 1e4 AS base_margin,
    round_even(scored_rows.margin * 1e4, 0) / 1e4 AS margin,
    impacts[1] AS tenure_months_impact,
    impacts[2] AS avg_monthly_visits_impact,
    impacts[3] AS visits_last_30_days_impact,
    impacts[4] AS visits_prev_30_days_impact,
    impacts[5] AS contract_type_impact,
    impacts[6] AS age_impact,
    impacts[7] AS membership_fee_impact,
    impacts[8] AS velocity_impact
FROM scored_rows
JOIN (
    SELECT row_id, list(round_even(contribution * 1e4, 0) / 1e4 ORDER BY feature_no) AS impacts
    FROM feature_contributions
    GROUP BY row_id
) USING (row_id)
