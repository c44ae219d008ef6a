-- uses: held_rows, report_entries
WITH exportable AS (
    SELECT client_id, table_name AS dataset, member_id FROM held_rows
    UNION ALL
    SELECT client_id, 'watchlists', member_id FROM report_entries
)
SELECT client_id, dataset, if(dataset = 'watchlists', 'json', 'csv') AS file_format,
    count(exportable.client_id) AS n_rows, count(DISTINCT member_id) AS members
FROM (
    SELECT DISTINCT client_id, unnest(['checkins', 'memberships', 'member_snapshots', 'watchlists']) AS dataset
    FROM rights_requests
    WHERE kind = 'export' AND closed_at IS NULL
)
LEFT JOIN exportable USING (client_id, dataset)
GROUP BY client_id, dataset
