-- Every visit once, with its first arrival and whether any copy came on time.
SELECT client_id, member_id, checkin_at, min(received_at) AS first_received_at,
    bool_or(received_at BETWEEN checkin_at AND checkin_at + INTERVAL 24 HOUR) AS on_time
FROM checkins
WHERE member_id IS NOT NULL AND checkin_at IS NOT NULL
GROUP BY ALL
