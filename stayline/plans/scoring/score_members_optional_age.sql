-- uses: checked_members
WITH aged AS (
    SELECT *,
        avg(age) OVER (PARTITION BY client_id) AS client_age,
        coalesce(age, client_age, means[6]) AS age_used,
        features[1:5] || [age_used] || features[7:8] AS filled
    FROM checked_members JOIN linear_models USING (client_id)
), margins AS (
    SELECT *, intercept + list_sum([weights[i] * (filled[i] - means[i]) / scales[i] FOR i IN range(1, 9)]) AS margin
    FROM aged
    WHERE len([value FOR value IN filled IF isfinite(value)]) = 8
)
SELECT row_id, client_id, member_id, age_used,
    CASE WHEN age IS NOT NULL THEN 'given' WHEN client_age IS NOT NULL THEN 'client_mean'
         ELSE 'model_mean' END AS age_source,
    round_even(100 / (1 + exp(-margin)) * 100, 0) / 100 AS churn_probability
FROM margins
