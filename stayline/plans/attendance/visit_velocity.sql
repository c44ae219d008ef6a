-- uses: distinct_visits
SELECT client_id, member_id, count(*) AS visits_total, max(checkin_at) AS last_visit_at,
    count(*) FILTER (checkin_at >= DATE '2026-05-02') AS visits_last_30_days,
    count(*) FILTER (checkin_at >= DATE '2026-04-02' AND checkin_at < DATE '2026-05-02') AS visits_prev_30_days,
    round_even((visits_last_30_days - visits_prev_30_days) / greatest(visits_prev_30_days, 1) * 1e4, 0) / 1e4
        AS velocity
FROM distinct_visits
WHERE checkin_at < DATE '2026-06-01'
GROUP BY client_id, member_id
