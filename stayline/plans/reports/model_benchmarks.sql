-- uses: report_documents
WITH results AS (
    SELECT client_id, coalesce(doc ->> '$.meta.pipeline_version', 'unknown') AS report_version,
        doc ->> '$.model.winner' AS winner,
        unnest(json_keys(doc, '$.model.all_models')) AS model_name, unnest(doc -> '$.model.all_models.*') AS scores
    FROM report_documents
)
SELECT report_version, model_name, count(*) AS reports, count(DISTINCT client_id) AS n_clients,
    count(*) FILTER (winner = model_name) AS wins,
    avg((scores ->> 'cv_recall')::DOUBLE) AS mean_cv_score,
    avg((scores ->> 'test_recall')::DOUBLE) AS mean_test_recall,
    median((scores ->> 'test_recall')::DOUBLE) AS median_test_recall
FROM results
GROUP BY report_version, model_name
