-- uses: member_tables
SELECT * EXCLUDE (as_known, last_visit_at) FROM member_tables WHERE snapshot_date <= DATE '2026-05-01' AND as_known
