-- uses: report_documents
WITH dated AS (
    SELECT object_key, client_id, report_date,
        (doc ->> '$.summary.churn_rate')::DOUBLE AS churn_rate,
        (doc ->> '$.summary.watchlist_count')::BIGINT AS watchlist_count,
        (doc ->> '$.summary.total_long_term_var')::DOUBLE AS total_long_term_var
    FROM report_documents
    WHERE report_date IS NOT NULL
)
SELECT object_key, client_id, (row_number() OVER by_date)::INTEGER AS report_no, report_date,
    churn_rate, watchlist_count, total_long_term_var,
    (report_date - lag(report_date) OVER by_date)::INTEGER AS days_since_previous,
    round_even((churn_rate - lag(churn_rate) OVER by_date) * 100, 0) / 100 AS churn_rate_change,
    watchlist_count - lag(watchlist_count) OVER by_date AS watchlist_change,
    round_even((total_long_term_var - lag(total_long_term_var) OVER by_date) * 100, 0) / 100 AS exposure_change
FROM dated
WINDOW by_date AS (PARTITION BY client_id ORDER BY report_date, object_key)
