-- uses: labelled_drivers
SELECT row_id, client_id, member_id,
    max(feature) FILTER (driver_rank = 1) AS driver_1,
    max(impact) FILTER (driver_rank = 1) AS driver_1_impact,
    max(label) FILTER (driver_rank = 1) AS driver_1_label,
    max(feature) FILTER (driver_rank = 2) AS driver_2,
    max(impact) FILTER (driver_rank = 2) AS driver_2_impact,
    max(label) FILTER (driver_rank = 2) AS driver_2_label,
    max(feature) FILTER (driver_rank = 3) AS driver_3,
    max(impact) FILTER (driver_rank = 3) AS driver_3_impact,
    max(label) FILTER (driver_rank = 3) AS driver_3_label
FROM labelled_drivers
GROUP BY row_id, client_id, member_id
