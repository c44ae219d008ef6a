-- uses: boosted_margins
SELECT row_id, client_id, member_id,
    round_even(100 / (1 + exp(-margin)) * 100, 0) / 100 AS churn_probability,
    CASE WHEN churn_probability > 90 THEN 'CRITICAL' WHEN churn_probability > 80 THEN 'HIGH'
         WHEN churn_probability > 70 THEN 'ELEVATED' ELSE 'MONITOR' END AS risk_level
FROM member_snapshots JOIN boosted_margins USING (row_id)
