-- One row per member row and feature.
-- uses: checked_members
SELECT row_id, client_id, member_id, churned, complete, labelled,
    unnest(range(1, 9))::INTEGER AS feature_no,
    unnest(['tenure_months', 'avg_monthly_visits', 'visits_last_30_days', 'visits_prev_30_days',
            'contract_type', 'age', 'membership_fee', 'velocity']) AS feature,
    unnest(features) AS value
FROM checked_members
