-- uses: watchlist, member_driver_labels
SELECT watchlist.*, member_driver_labels.* EXCLUDE (row_id, client_id, member_id)
FROM watchlist JOIN member_driver_labels USING (row_id)
