-- uses: report_entries, report_trend
WITH listed AS (
    SELECT report_trend.client_id, report_no, member_id, risk_level, score
    FROM report_entries JOIN report_trend USING (object_key)
    WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_key, member_id ORDER BY entry_no) = 1
)
SELECT object_key, member_id, client_id,
    CASE WHEN earlier.member_id IS NULL THEN 'joined' WHEN later.member_id IS NULL THEN 'left'
         WHEN earlier.risk_level IS DISTINCT FROM later.risk_level THEN 'changed_tier' ELSE 'stayed' END AS movement,
    earlier.risk_level AS previous_level, later.risk_level,
    earlier.score AS previous_probability, later.score AS churn_probability
FROM listed AS later
FULL JOIN (SELECT * REPLACE (report_no + 1 AS report_no) FROM listed) AS earlier USING (client_id, report_no, member_id)
JOIN report_trend USING (client_id, report_no)
WHERE report_no > 1
