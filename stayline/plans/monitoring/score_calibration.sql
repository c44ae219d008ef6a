-- uses: scored_rows, score_members_boosted
WITH scores AS (
    SELECT row_id, 'Logistic_Regression' AS model_name, churn_probability FROM scored_rows
    UNION ALL
    SELECT row_id, 'Boosted_Trees', churn_probability FROM score_members_boosted
)
SELECT client_id, model_name, least(floor(churn_probability / 10) * 10, 90)::INTEGER AS band_from,
    count(*) AS members, count(*) FILTER (churned = 1) AS churners,
    avg(churn_probability) AS predicted_pct, churners / members * 100 AS observed_pct,
    sum(round_even(churn_probability / 100 * membership_fee * 100, 0) / 100) AS predicted_monthly_loss,
    coalesce(sum(membership_fee) FILTER (churned = 1), 0) AS observed_monthly_loss,
    predicted_pct - observed_pct AS overstatement
FROM scores JOIN checked_members USING (row_id)
WHERE labelled
GROUP BY client_id, model_name, band_from
