-- uses: membership_rectification
SELECT client_id, date_trunc('month', joined_on)::DATE AS cohort_month, months_in, count(*) AS eligible,
    count(*) FILTER (cancelled_on IS NULL OR cancelled_on >= joined_on + 30 * months_in) AS retained,
    retained / eligible AS retention_rate
FROM (SELECT *, unnest([1, 3, 6, 12]) AS months_in FROM membership_rectification)
WHERE joined_on + 30 * months_in <= DATE '2026-06-01'
GROUP BY client_id, cohort_month, months_in
