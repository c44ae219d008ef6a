-- Every upload's header, next to the ten names that it should hold.
-- uses: csv_records
SELECT object_key, split_part(object_key, '/', 1) AS client_id, coalesce(fields, []) AS header,
    ['member_id', 'tenure_months', 'avg_monthly_visits', 'visits_last_30_days', 'visits_prev_30_days',
     'contract_type', 'age', 'membership_fee', 'velocity', 'churned'] AS required
FROM raw_files LEFT JOIN (SELECT * FROM csv_records WHERE record_no = 0) USING (object_key)
