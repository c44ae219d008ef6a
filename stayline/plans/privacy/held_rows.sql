-- One row for every row of clients' data, in whichever table.
SELECT 'checkins' AS table_name, client_id, member_id, received_at AS dated_at FROM checkins
UNION ALL SELECT 'memberships', client_id, member_id, exported_at FROM memberships
UNION ALL SELECT 'member_snapshots', client_id, member_id, NULL FROM member_snapshots
UNION ALL SELECT 'raw_files', split_part(object_key, '/', 1), NULL, modified_at FROM raw_files
UNION ALL SELECT 'report_files', split_part(object_key, '/', 1), NULL, modified_at FROM report_files
UNION ALL SELECT 'uploads', client_name, NULL, uploaded_at FROM uploads
UNION ALL SELECT 'linear_models', client_id, NULL, NULL FROM linear_models
UNION ALL SELECT 'boosted_trees', client_id, NULL, NULL FROM boosted_trees
