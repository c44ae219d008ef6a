-- uses: feature_contributions
SELECT row_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY abs(push) DESC, feature_no DESC))::INTEGER AS driver_rank,
    client_id, member_id, feature, round_even(push * 1e4, 0) / 1e4 AS impact, push > 0 AS raises_risk
FROM (SELECT *, round_even(contribution * 1e9, 0) / 1e9 AS push FROM feature_contributions)
QUALIFY driver_rank <= 3
