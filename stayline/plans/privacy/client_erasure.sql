-- uses: held_rows
SELECT table_name, count(*) FILTER (erased) AS rows_erased, count(DISTINCT client_id) FILTER (erased) AS clients_erased,
    count(*) FILTER (NOT erased) AS rows_kept
FROM (
    SELECT unnest(['checkins', 'memberships', 'member_snapshots', 'raw_files', 'report_files', 'uploads',
                   'linear_models', 'boosted_trees']) AS table_name
)
LEFT JOIN (
    SELECT *, client_id IN (SELECT client_id FROM rights_requests WHERE kind = 'erasure') AS erased FROM held_rows
) USING (table_name)
GROUP BY table_name
