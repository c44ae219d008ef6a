SELECT client_id,
    count(*) AS total_members,
    count(*) FILTER (churned IN (0, 1)) AS known_outcomes,
    count(*) FILTER (churned = 1) AS churners,
    round_even(churners / nullif(known_outcomes, 0) * 100 * 100, 0) / 100 AS churn_rate,
    coalesce(sum(membership_fee) FILTER (isfinite(membership_fee)), 0) AS total_monthly_revenue
FROM member_snapshots
GROUP BY client_id
