-- uses: distinct_visits
WITH months AS (
    SELECT client_id, date_trunc('month', checkin_at)::DATE AS month_start,
        count(*) AS visits, count(DISTINCT member_id) AS members
    FROM distinct_visits
    GROUP BY ALL
)
SELECT months.*, months.visits / day(last_day(months.month_start)) AS visits_per_day,
    (months.visits - previous.visits) / previous.visits AS visit_change
FROM months
LEFT JOIN months AS previous
    ON previous.client_id = months.client_id AND previous.month_start + INTERVAL 1 MONTH = months.month_start
