-- One row per scored row and feature, with its push away from the client's average member.
-- uses: member_feature_values
SELECT row_id, client_id, member_id, feature_no, feature,
    weights[feature_no] * (value - avg(value) OVER (PARTITION BY client_id, feature)) / scales[feature_no]
        AS contribution
FROM member_feature_values JOIN linear_models USING (client_id)
WHERE complete
