-- uses: member_feature_values
SELECT client_id, feature, feature_no, count(*) AS n_rows, avg(value) AS mean_value,
    if(min(value) = max(value), 0, stddev_pop(value)) AS std_value,
    if(std_value = 0, 1, std_value) AS scale_value
FROM member_feature_values
WHERE labelled
GROUP BY client_id, feature, feature_no
