-- Every portal request once, with the user name as sign-in looks it up.
SELECT DISTINCT * REPLACE (lower(regexp_replace(username, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS username)
FROM portal_requests
