-- The top drivers with their sentences.
-- uses: top_drivers
SELECT top_drivers.*, if(raises_risk, raising, lowering) AS label
FROM top_drivers
JOIN (VALUES
    ('tenure_months', 'New member — onboarding risk', 'Long-standing member — lifestyle shift risk'),
    ('avg_monthly_visits', 'Historically low engagement', 'Historically high engagement'),
    ('visits_last_30_days', 'Recent visits are very low', 'Recent visits are healthy'),
    ('visits_prev_30_days', 'Prior period visits were low', 'Prior period visits were high'),
    ('contract_type', 'Monthly contract — higher churn risk', 'Annual contract — lower churn risk'),
    ('age', 'Age profile associated with higher churn', 'Age profile associated with lower churn'),
    ('membership_fee', 'Higher fee tier', 'Lower fee tier'),
    ('velocity', 'Visit frequency is falling sharply', 'Visit frequency is stable or rising')
) AS sentences (feature, raising, lowering) USING (feature)
