-- uses: scored_rows
SELECT client_id, threshold, save_pct,
    count(*) FILTER (churn_probability >= threshold) AS watchlist_count,
    count(*) FILTER (churn_probability >= threshold AND churned = 1) AS churners,
    coalesce(sum(short_term_var) FILTER (churn_probability >= threshold), 0) AS total_short_term_var,
    watchlist_count * save_pct // 100 AS saveable_members,
    coalesce(saveable_members * avg(membership_fee) FILTER (churn_probability >= threshold), 0) AS monthly_recovery
FROM (
    SELECT *, unnest([20, 30, 40]) AS save_pct
    FROM (SELECT *, unnest([50, 60, 70, 80, 90]) AS threshold FROM scored_rows)
)
GROUP BY client_id, threshold, save_pct
