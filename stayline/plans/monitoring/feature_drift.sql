-- uses: member_feature_values
WITH today AS (
    SELECT client_id, feature, feature_no, count(*) AS n_rows, avg(value) AS current_mean,
        if(min(value) = max(value), 0, stddev_pop(value)) AS current_deviation
    FROM member_feature_values
    WHERE complete
    GROUP BY client_id, feature, feature_no
)
SELECT client_id, n_rows, feature, means[feature_no] AS model_mean, scales[feature_no] AS model_scale,
    current_mean, current_deviation, (current_mean - model_mean) / model_scale AS shift,
    weights[feature_no] * shift AS margin_shift,
    abs(shift) >= 0.25 AND abs(shift) >= 3 / sqrt(n_rows) AS has_drifted
FROM today JOIN linear_models USING (client_id)
