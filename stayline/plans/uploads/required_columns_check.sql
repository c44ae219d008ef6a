-- uses: csv_headers
SELECT object_key, client_id, len(header)::INTEGER AS header_fields,
    coalesce(array_to_string(list_sort([name FOR name IN required IF name NOT IN header]), ','), '') AS missing_columns,
    len([name FOR name IN header IF name NOT IN required])::INTEGER AS extra_columns,
    list_has_all(header, required) AS accepted
FROM csv_headers
