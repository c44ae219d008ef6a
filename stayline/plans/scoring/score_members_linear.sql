-- uses: scored_rows
SELECT row_id, client_id, member_id, churn_probability, risk_level FROM scored_rows
