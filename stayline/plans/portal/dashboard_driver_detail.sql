-- uses: report_entries
WITH lines AS (
    SELECT *, entry ->> ('driver_' || driver_rank || '_label') AS label,
        (entry ->> ('driver_' || driver_rank || '_impact'))::DOUBLE AS impact
    FROM (SELECT *, unnest([1, 2, 3]) AS driver_rank FROM report_entries)
)
SELECT object_key, entry_no, driver_rank, member_id, label,
    ['-', '', '+'][sign(impact) + 2] || format('{:.3f}', round_even(abs(impact) * 1000, 0) / 1000) AS impact_text,
    ['neg', 'neg', 'pos'][sign(impact) + 2] AS impact_class
FROM lines
WHERE label <> ''
