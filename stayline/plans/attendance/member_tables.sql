-- The derived member table for the first of every month: from all data, and as it was known on that day.
-- uses: distinct_visits
WITH records AS (
    SELECT *
    FROM (
        SELECT *, unnest([false, true]) AS as_known
        FROM (
            SELECT *, unnest(range(DATE '2025-07-01', DATE '2026-06-02', INTERVAL 1 MONTH))::DATE AS day
            FROM memberships
        )
    )
    WHERE member_id IS NOT NULL AND (NOT as_known OR exported_at < day)
    QUALIFY row_number() OVER (
        PARTITION BY day, as_known, client_id, member_id ORDER BY exported_at DESC, record_id DESC) = 1
), visited AS (
    SELECT *, checkin_at < day AND (NOT as_known OR first_received_at < day) AS counted
    FROM records LEFT JOIN distinct_visits USING (client_id, member_id)
    WHERE joined_on < day AND (cancelled_on IS NULL OR cancelled_on >= day)
)
SELECT day AS snapshot_date, as_known, max(checkin_at) FILTER (counted) AS last_visit_at, client_id, member_id,
    ((day - joined_on) // 30)::INTEGER AS tenure_months,
    round_even(count(*) FILTER (counted) / greatest(tenure_months, 1) * 100, 0) / 100 AS avg_monthly_visits,
    (count(*) FILTER (counted AND checkin_at >= day - 30))::INTEGER AS visits_last_30_days,
    (count(*) FILTER (counted AND checkin_at >= day - 60 AND checkin_at < day - 30))::INTEGER AS visits_prev_30_days,
    CASE WHEN regexp_full_match(lower(membership_type), '[[:space:]]*monthly[[:space:]]*') THEN 1
         WHEN regexp_full_match(lower(membership_type), '[[:space:]]*annual[[:space:]]*') THEN 0 END AS contract_type,
    try_cast(regexp_extract(age_range, '^[[:space:]]*([0-9]{1,3})', 1) AS INTEGER) AS age,
    monthly_fee AS membership_fee,
    round_even((visits_last_30_days - visits_prev_30_days) / greatest(visits_prev_30_days, 1) * 1e4, 0) / 1e4
        AS velocity,
    (count(*) FILTER (checkin_at >= day AND checkin_at < day + 30) = 0)::INTEGER AS churned
FROM visited
GROUP BY day, as_known, client_id, member_id, joined_on, membership_type, age_range, monthly_fee
