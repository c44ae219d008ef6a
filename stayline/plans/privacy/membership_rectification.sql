SELECT client_id, member_id, * EXCLUDE (client_id, member_id),
    count(DISTINCT record_id) OVER (PARTITION BY client_id, member_id) AS versions
FROM memberships
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id, member_id ORDER BY exported_at DESC, record_id DESC) = 1
