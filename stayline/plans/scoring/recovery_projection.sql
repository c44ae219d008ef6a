-- uses: scored_rows
SELECT client_id,
    count(*) FILTER (churn_probability >= 70) AS watchlist_count,
    watchlist_count * 3 // 10 AS saveable_members,
    coalesce(avg(membership_fee) FILTER (churn_probability >= 70), 0) AS avg_watchlist_fee,
    round_even(saveable_members * avg_watchlist_fee * 100, 0) / 100 AS monthly_recovery,
    round_even(monthly_recovery * 12 * 100, 0) / 100 AS annual_recovery
FROM scored_rows
GROUP BY client_id
