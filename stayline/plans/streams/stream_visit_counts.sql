-- uses: distinct_visits
SELECT client_id, window_end, count(*) AS members, count(*) FILTER (n = 1) AS single_visit_members,
    sum(n)::BIGINT AS visits, max(n) AS most_visits
FROM (
    SELECT client_id, member_id, checkin_at::DATE + days_later::INTEGER AS window_end, count(*) AS n
    FROM (SELECT *, unnest(range(1, 31)) AS days_later FROM distinct_visits WHERE on_time)
    GROUP BY ALL
)
GROUP BY client_id, window_end
