SELECT DISTINCT username, client_id, coalesce(user_role = 'admin', false) AS is_admin,
    upper(username[1]) || lower(username[2:]) AS greeting_name,
    username = lower(regexp_replace(username, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS can_sign_in
FROM (SELECT *, unnest(client_ids) AS client_id FROM portal_users)
WHERE client_id IS NOT NULL
