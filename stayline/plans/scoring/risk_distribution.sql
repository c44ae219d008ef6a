-- uses: watchlist
SELECT client_id, risk_level,
    list_position(['CRITICAL', 'HIGH', 'ELEVATED', 'MONITOR'], risk_level) AS tier_no,
    count(*) AS members,
    round_even(count(*) / sum(count(*)) OVER (PARTITION BY client_id) * 100 * 10, 0) / 10 AS share_pct
FROM watchlist
GROUP BY client_id, risk_level
