-- uses: csv_headers
WITH fields AS (SELECT object_key, record_no, unnest(fields) AS field FROM csv_records WHERE record_no > 0)
SELECT object_key, client_id,
    len([name FOR name IN header IF regexp_matches(lower(name), 'name|email|phone|card|bank')])::INTEGER
        AS flagged_columns,
    count(DISTINCT record_no) FILTER (regexp_matches(field, '[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]')) AS email_records,
    count(DISTINCT record_no) FILTER (regexp_full_match(translate(field, ' -+', ''), '[0-9]{11,19}')) AS number_records,
    flagged_columns + email_records + number_records > 0 AS rejected
FROM csv_headers LEFT JOIN fields USING (object_key)
GROUP BY object_key, client_id, header
