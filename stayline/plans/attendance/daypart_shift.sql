-- uses: distinct_visits
WITH bands AS (
    SELECT client_id, member_id, hour(checkin_at) // 6 AS band_no,
        ['night', 'morning', 'afternoon', 'evening'][band_no + 1] AS band,
        count(*) FILTER (checkin_at < DATE '2026-05-02') AS earlier,
        count(*) FILTER (checkin_at >= DATE '2026-05-02') AS later
    FROM distinct_visits
    WHERE checkin_at >= DATE '2026-04-02' AND checkin_at < DATE '2026-06-01'
    GROUP BY ALL
), shares AS (
    SELECT *, earlier / sum(earlier) OVER of_member AS earlier_share, later / sum(later) OVER of_member AS share
    FROM bands
    WINDOW of_member AS (PARTITION BY client_id, member_id)
)
SELECT client_id, member_id,
    sum(if(band = 'night', share, 0)) AS night_share,
    sum(if(band = 'morning', share, 0)) AS morning_share,
    sum(if(band = 'afternoon', share, 0)) AS afternoon_share,
    sum(if(band = 'evening', share, 0)) AS evening_share,
    first(band ORDER BY earlier DESC, band_no) AS previous_band,
    first(band ORDER BY later DESC, band_no) AS last_band,
    sum(abs(share - earlier_share)) / 2 AS shift
FROM shares
GROUP BY client_id, member_id
HAVING sum(earlier) > 0 AND sum(later) > 0
