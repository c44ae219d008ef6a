-- Every stored report with its load status and, if it is readable, its JSON document.
SELECT object_key, split_part(object_key, '/', 1) AS client_id, split_part(object_key, '/', -1) AS filename,
    modified_at,
    CASE WHEN NOT ends_with(object_key, '.json') THEN 'skipped'
         WHEN json_text = '' THEN 'empty'
         WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN len(json_keys(parsed)) = 0 THEN 'empty'
         ELSE 'loaded' END AS load_status,
    if(load_status = 'loaded', parsed, NULL) AS doc,
    try_strptime(doc ->> '$.meta.snapshot_date', ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS report_date
FROM (SELECT *, try_cast(regexp_replace(json_text, '":\s*NaN', '": null', 'g') AS JSON) AS parsed FROM report_files)
