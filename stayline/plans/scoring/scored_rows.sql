-- Complete member rows scored by their client's logistic model.
-- uses: checked_members
SELECT checked_members.*,
    intercept
        + weights[1] * (tenure_months - means[1]) / scales[1]
        + weights[2] * (avg_monthly_visits - means[2]) / scales[2]
        + weights[3] * (visits_last_30_days - means[3]) / scales[3]
        + weights[4] * (visits_prev_30_days - means[4]) / scales[4]
        + weights[5] * (contract_type - means[5]) / scales[5]
        + weights[6] * (age - means[6]) / scales[6]
        + weights[7] * (membership_fee - means[7]) / scales[7]
        + weights[8] * (velocity - means[8]) / scales[8] AS margin,
    round_even(100 / (1 + exp(-margin)) * 100, 0) / 100 AS churn_probability,
    CASE WHEN churn_probability > 90 THEN 'CRITICAL' WHEN churn_probability > 80 THEN 'HIGH'
         WHEN churn_probability > 70 THEN 'ELEVATED' ELSE 'MONITOR' END AS risk_level,
    round_even(churn_probability / 100 * membership_fee * 100, 0) / 100 AS short_term_var,
    round_even(short_term_var * 12 * 100, 0) / 100 AS long_term_var
FROM checked_members JOIN linear_models USING (client_id)
WHERE complete
