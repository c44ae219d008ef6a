-- uses: scored_rows
SELECT client_id, risk_level, count(*) AS members, count(*) FILTER (churn_probability >= 70) AS watchlist_count,
    coalesce(sum(short_term_var) FILTER (churn_probability >= 70), 0) AS total_short_term_var
FROM scored_rows
GROUP BY client_id, risk_level
