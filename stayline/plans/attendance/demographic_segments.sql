-- uses: membership_rectification
WITH segmented AS (
    SELECT client_id, monthly_fee, coalesce(cancelled_on < DATE '2026-06-01', false) AS cancelled,
        unnest(['age_range', 'postcode_district']) AS dimension,
        regexp_replace(unnest([age_range, postcode_district]), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS written
    FROM membership_rectification
)
SELECT client_id, dimension, coalesce(nullif(replace(upper(written), '–', '-'), ''), 'UNKNOWN') AS segment,
    count(*) AS members, count(*) FILTER (cancelled) AS cancelled_members, cancelled_members / members AS cancel_rate,
    coalesce(sum(monthly_fee) FILTER (NOT cancelled AND isfinite(monthly_fee)), 0) AS monthly_revenue
FROM segmented
GROUP BY client_id, dimension, segment
