SELECT upload_id, row_number() OVER (ORDER BY uploaded_at DESC NULLS LAST, upload_id DESC) AS queue_no,
    client_name, client_name || '/raw/' || filename AS object_key, uploaded_at, status, lower(status) AS badge,
    if(upper(status) = 'LIVE', 'PENDING', 'LIVE') AS next_status,
    if(upper(status) = 'LIVE', 'Undo Live', 'Mark Live') AS action_label
FROM uploads
