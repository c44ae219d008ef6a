-- uses: report_documents
SELECT object_key, driver_no, unnest([1, 2, 3]) AS suggestion_no,
    driver ->> 'feature' AS feature, driver ->> 'label' AS label,
    round_even((driver ->> 'prevalence_pct')::DOUBLE * 10, 0) / 10 AS prevalence_pct,
    unnest(CASE driver ->> 'feature'
        WHEN 'velocity' THEN [
            'Flag for "Re-engagement" SMS sequence',
            'Schedule 1-on-1 performance review',
            'Adjust load: Reduce high-intensity volume by 10%']
        WHEN 'visits_last_30_days' THEN [
            'Automated "Miss You" trigger',
            'Verify injury status via athlete app',
            'Check hydration & sleep logs for fatigue']
        ELSE [
            'Standard membership check-in',
            'Review baseline metrics with athlete',
            'Monitor next 7-day engagement trend'] END) AS suggestion
FROM (
    SELECT object_key, generate_subscripts(doc -> '$.summary.macro_drivers[*]', 1)::INTEGER AS driver_no,
        unnest(doc -> '$.summary.macro_drivers[*]') AS driver
    FROM report_documents
)
