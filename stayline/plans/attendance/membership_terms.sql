-- uses: member_tables
SELECT client_id, member_id, tenure_months, contract_type, age, membership_fee
FROM member_tables
WHERE snapshot_date = DATE '2026-06-01' AND NOT as_known
