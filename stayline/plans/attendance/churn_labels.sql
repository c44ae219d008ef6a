-- uses: membership_rectification, distinct_visits
SELECT client_id, member_id, (min(checkin_at) IS NULL)::INTEGER AS churned, min(checkin_at) AS first_return_at,
    coalesce(cancelled_on BETWEEN DATE '2026-05-01' AND DATE '2026-05-30', false) AS cancelled
FROM membership_rectification
LEFT JOIN (
    SELECT * FROM distinct_visits WHERE checkin_at >= DATE '2026-05-01' AND checkin_at < DATE '2026-05-31'
) USING (client_id, member_id)
WHERE joined_on < DATE '2026-05-01' AND (cancelled_on IS NULL OR cancelled_on >= DATE '2026-05-01')
GROUP BY client_id, member_id, cancelled_on
