-- uses: scored_rows
SELECT client_id,
    count(*) AS scored_members,
    count(*) FILTER (churn_probability >= 70) AS watchlist_count,
    round_even(avg(churn_probability) FILTER (churn_probability >= 70) * 100, 0) / 100 AS avg_risk_score,
    coalesce(sum(short_term_var) FILTER (churn_probability >= 70), 0) AS total_short_term_var,
    coalesce(sum(long_term_var) FILTER (churn_probability >= 70), 0) AS total_long_term_var
FROM scored_rows
GROUP BY client_id
