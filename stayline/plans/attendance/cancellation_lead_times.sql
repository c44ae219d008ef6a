-- uses: membership_rectification
WITH leavers AS (
    SELECT client_id, monthly_fee, cancelled_on - (
        SELECT max(checkin_at)::DATE FROM checkins
        WHERE checkins.client_id = record.client_id AND checkins.member_id = record.member_id
            AND checkin_at < TIMESTAMP '2026-06-01'
    ) AS gap
    FROM membership_rectification AS record
    WHERE cancelled_on < DATE '2026-06-01'
)
SELECT client_id,
    CASE WHEN gap IS NULL THEN 'no visit' WHEN gap < 14 THEN 'under 14' WHEN gap < 30 THEN '14 to 29'
         WHEN gap < 60 THEN '30 to 59' WHEN gap < 90 THEN '60 to 89' ELSE '90 or more' END AS days_absent,
    count(*) AS cancellations, coalesce(sum(monthly_fee) FILTER (isfinite(monthly_fee)), 0) AS lost_monthly_fees,
    count(*) / sum(count(*)) OVER (PARTITION BY client_id) AS share
FROM leavers
GROUP BY client_id, days_absent
