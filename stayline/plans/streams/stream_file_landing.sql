-- uses: arrived_files, pii_file_gate, required_columns_check, member_csv_ingest
SELECT arrived_files.*, if(rejected OR NOT accepted, 'REJECTED', 'PENDING') AS status,
    CASE WHEN rejected THEN 'personal_data' WHEN NOT accepted THEN 'missing_columns' END AS reason,
    if(reason IS NULL, coalesce(good, 0), 0) AS good_rows,
    if(reason IS NULL, records - good_rows, 0) AS bad_rows
FROM arrived_files
JOIN pii_file_gate USING (object_key)
JOIN required_columns_check USING (object_key)
LEFT JOIN (SELECT object_key, max(record_no) AS records FROM csv_records GROUP BY ALL) USING (object_key)
LEFT JOIN (SELECT object_key, count(*) AS good FROM member_csv_ingest GROUP BY ALL) USING (object_key)
