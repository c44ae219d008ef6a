WITH checked AS (
    SELECT *, member_id IS NOT NULL AND coalesce(checkin_at <= received_at, false) AS valid,
        row_number() OVER (PARTITION BY client_id, member_id, checkin_at, valid ORDER BY received_at) AS copy_no
    FROM checkins
)
SELECT client_id, received_at::DATE AS received_on,
    count(*) FILTER (valid AND copy_no = 1) AS accepted_rows,
    count(*) FILTER (valid AND copy_no > 1) AS duplicate_rows,
    count(*) FILTER (NOT valid) AS invalid_rows,
    count(*) FILTER (valid AND copy_no = 1 AND received_at > checkin_at + INTERVAL 24 HOUR) AS late_rows
FROM checked
GROUP BY ALL
