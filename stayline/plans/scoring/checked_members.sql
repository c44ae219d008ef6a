-- Member rows with their features as a list, and whether they are complete and labelled.
SELECT *,
    [tenure_months, avg_monthly_visits, visits_last_30_days, visits_prev_30_days,
     contract_type, age, membership_fee, velocity]::DOUBLE[] AS features,
    len([value FOR value IN features IF isfinite(value)]) = 8 AS complete,
    complete AND coalesce(churned IN (0, 1), false) AS labelled
FROM member_snapshots
