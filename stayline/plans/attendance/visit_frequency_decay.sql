-- uses: distinct_visits
WITH weekly AS (
    SELECT client_id, member_id, (checkin_at::DATE - (DATE '2026-06-01' - 84)) // 7 + 1 AS week, count(*) AS n
    FROM distinct_visits
    WHERE checkin_at >= DATE '2026-06-01' - 84 AND checkin_at < DATE '2026-06-01'
    GROUP BY ALL
)
SELECT client_id, member_id, sum(n)::BIGINT AS visits, count(n)::INTEGER AS active_weeks,
    round_even(regr_slope(coalesce(n, 0), week) * 1e4, 0) / 1e4 AS weekly_slope,
    (12 - max(week) FILTER (n > 0))::INTEGER AS quiet_weeks
FROM (SELECT DISTINCT client_id, member_id, unnest(range(1, 13)) AS week FROM weekly)
LEFT JOIN weekly USING (client_id, member_id, week)
GROUP BY client_id, member_id
