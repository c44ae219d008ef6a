WITH delivered AS (
    SELECT object_key, split_part(object_key, '/', 1) AS client_id,
        (SELECT min(report.modified_at)::DATE
         FROM report_files AS report
         WHERE split_part(report.object_key, '/', 1) = split_part(raw.object_key, '/', 1)
             AND ends_with(report.object_key, '.json') AND report.modified_at >= raw.modified_at) AS delivered_on
    FROM raw_files AS raw
)
SELECT object_key, client_id, kind, delivered_on,
    CASE kind WHEN 'audit' THEN delivered_on + 30
              WHEN 'ongoing' THEN if(retain_until > terminated_on + 30, retain_until, terminated_on + 30)
    END AS delete_by,
    coalesce(delete_by <= DATE '2026-06-01', false) AS is_due
FROM delivered LEFT JOIN engagements USING (client_id)
