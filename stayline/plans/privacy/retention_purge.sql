-- uses: held_rows
SELECT client_id, table_name, count(*) FILTER (expired) AS rows_expired,
    count(*) FILTER (expired IS NOT true) AS rows_kept
FROM (
    SELECT client_id, table_name,
        CASE WHEN kind = 'ongoing'
                 THEN terminated_on IS NOT NULL AND greatest(terminated_on + 30, retain_until) <= DATE '2026-06-01'
             WHEN kind = 'audit' AND table_name = 'member_snapshots'
                 THEN list_max(deliveries)::DATE <= DATE '2026-05-02'
             WHEN kind = 'audit' AND table_name IN ('raw_files', 'checkins', 'memberships')
                 THEN len([sent FOR sent IN deliveries IF sent >= dated_at AND sent::DATE <= DATE '2026-05-02']) > 0
        END AS expired
    FROM held_rows
    LEFT JOIN engagements USING (client_id)
    LEFT JOIN (
        SELECT split_part(object_key, '/', 1) AS client_id, list(modified_at) AS deliveries
        FROM report_files WHERE ends_with(object_key, '.json') GROUP BY ALL
    ) USING (client_id)
)
GROUP BY client_id, table_name
