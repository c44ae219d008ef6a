SELECT client_id,
    round_even(fee * 100, 0) / 100 AS avg_monthly_fee,
    round_even(tenure * 10, 0) / 10 AS avg_tenure_months,
    round_even(fee * tenure * 100, 0) / 100 AS avg_ltv
FROM (
    SELECT client_id, avg(membership_fee) FILTER (isfinite(membership_fee)) AS fee, avg(tenure_months) AS tenure
    FROM member_snapshots
    GROUP BY client_id
)
