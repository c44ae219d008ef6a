-- uses: scored_rows
WITH valued AS (
    SELECT *, membership_fee * mean_tenure AS lifetime_value, churn_probability / 100 * lifetime_value AS value_at_risk
    FROM scored_rows
    JOIN (SELECT client_id, avg(tenure_months) AS mean_tenure FROM member_snapshots GROUP BY ALL) USING (client_id)
    WHERE churn_probability >= 70
)
SELECT row_id, client_id, member_id, row_number() OVER down_the_list AS priority,
    churn_probability, lifetime_value, value_at_risk, sum(value_at_risk) OVER down_the_list AS covered_value
FROM valued
WINDOW down_the_list AS (PARTITION BY client_id ORDER BY churn_probability * membership_fee DESC, row_id)
