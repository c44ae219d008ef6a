-- uses: distinct_visits
SELECT client_id, member_id, checkin_at AS last_visit_at, checkin_at + INTERVAL 30 DAY AS alert_at,
    lead(checkin_at) OVER (PARTITION BY client_id, member_id ORDER BY checkin_at) AS returned_at
FROM distinct_visits
WHERE on_time
QUALIFY alert_at < DATE '2026-06-01' AND (returned_at IS NULL OR returned_at > alert_at)
