-- uses: report_entries
SELECT object_key, entry_no, '#' || member_id AS member_label, risk_level,
    format('{:.1f}%', round_even(score * 10, 0) / 10 + 0) AS churn_probability,
    coalesce(nullif(entry ->> 'driver_1_label', ''), '—') AS primary_driver,
    format('£{:,.2f}', round_even(fee * 100, 0) / 100 + 0) AS monthly_fee,
    format('£{:,.2f}', round_even((entry ->> '$.short_term_var')::DOUBLE * 100, 0) / 100 + 0) AS monthly_var,
    format('£{:,.2f}', round_even((entry ->> '$.long_term_var')::DOUBLE * 100, 0) / 100 + 0) AS annual_var
FROM report_entries
