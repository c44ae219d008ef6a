-- uses: scored_rows
SELECT row_id, client_id,
    row_number() OVER (PARTITION BY client_id ORDER BY long_term_var DESC, row_id) AS list_rank,
    member_id, churn_probability, risk_level, membership_fee, short_term_var, long_term_var
FROM scored_rows
WHERE churn_probability >= 70
