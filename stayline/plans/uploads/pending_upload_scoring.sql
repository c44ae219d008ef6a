-- uses: member_csv_ingest, pii_file_gate, required_columns_check
WITH margins AS (
    SELECT object_key,
        intercept
            + weights[1] * (tenure_months - means[1]) / scales[1]
            + weights[2] * (avg_monthly_visits - means[2]) / scales[2]
            + weights[3] * (visits_last_30_days - means[3]) / scales[3]
            + weights[4] * (visits_prev_30_days - means[4]) / scales[4]
            + weights[5] * (contract_type - means[5]) / scales[5]
            + weights[6] * (age - means[6]) / scales[6]
            + weights[7] * (membership_fee - means[7]) / scales[7]
            + weights[8] * (velocity - means[8]) / scales[8] AS margin
    FROM member_csv_ingest JOIN linear_models USING (client_id)
), decided AS (
    SELECT upload_id, object_key,
        CASE WHEN client_name IN (SELECT client_id FROM rights_requests WHERE kind = 'restrict' AND closed_at IS NULL)
                 THEN 'paused'
             WHEN rejected IS NULL THEN 'no_file'
             WHEN rejected THEN 'personal_data'
             WHEN NOT accepted THEN 'missing_columns'
             WHEN client_name NOT IN (SELECT client_id FROM linear_models) THEN 'no_model'
             ELSE 'scored' END AS outcome
    FROM (SELECT *, client_name || '/raw/' || filename AS object_key FROM uploads WHERE upper(status) = 'PENDING')
    LEFT JOIN pii_file_gate USING (object_key)
    LEFT JOIN required_columns_check USING (object_key)
)
SELECT upload_id, decided.object_key, outcome,
    if(outcome = 'scored', count(margins.object_key), NULL) AS good_rows,
    if(outcome = 'scored', count(margin), NULL) AS scored_rows,
    if(outcome = 'scored', count(*) FILTER (round_even(100 / (1 + exp(-margin)) * 100, 0) >= 7000), NULL)
        AS watchlist_count
FROM decided LEFT JOIN margins USING (object_key)
GROUP BY upload_id, decided.object_key, outcome
