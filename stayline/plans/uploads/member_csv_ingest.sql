-- uses: csv_headers
WITH picked AS (
    SELECT object_key, record_no, client_id, [fields[list_position(header, name)] FOR name IN required] AS cells
    FROM csv_records JOIN csv_headers USING (object_key)
    WHERE record_no > 0 AND list_has_all(header, required) AND len(fields) = len(header)
)
SELECT object_key, record_no, client_id, nullif(cells[1], '') AS member_id,
    try_cast(cells[2] AS INTEGER) AS tenure_months,
    try_cast(cells[3] AS DOUBLE) AS avg_monthly_visits,
    try_cast(cells[4] AS INTEGER) AS visits_last_30_days,
    try_cast(cells[5] AS INTEGER) AS visits_prev_30_days,
    try_cast(cells[6] AS INTEGER) AS contract_type,
    try_cast(cells[7] AS INTEGER) AS age,
    try_cast(cells[8] AS DOUBLE) AS membership_fee,
    try_cast(cells[9] AS DOUBLE) AS velocity,
    try_cast(cells[10] AS INTEGER) AS churned
FROM picked
WHERE list_bool_and([regexp_full_match(cells[i], '(-?[0-9]{1,9})?') FOR i IN [2, 4, 5, 6, 7, 10]])
    AND list_bool_and([regexp_full_match(cells[i], '(-?[0-9]+(\.[0-9]+)?)?') FOR i IN [3, 8, 9]])
