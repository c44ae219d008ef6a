-- Every stored upload with the names under which it is logged.
SELECT object_key, split_part(object_key, '/', 1) AS client_name,
    substr(object_key, strpos(object_key, '/raw/') + 5) AS filename, modified_at AS uploaded_at
FROM raw_files
