-- uses: held_rows
SELECT client_id, table_name, count(held_rows.client_id) AS n_rows,
    if(table_name IN ('checkins', 'memberships', 'member_snapshots'), count(DISTINCT member_id), NULL) AS members,
    min(dated_at) AS first_at, max(dated_at) AS last_at
FROM (
    SELECT DISTINCT client_id,
        unnest(['checkins', 'memberships', 'member_snapshots', 'raw_files', 'report_files', 'uploads']) AS table_name
    FROM rights_requests
    WHERE kind = 'access' AND closed_at IS NULL
)
LEFT JOIN held_rows USING (client_id, table_name)
GROUP BY client_id, table_name
