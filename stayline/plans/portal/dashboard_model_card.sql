-- uses: report_documents
SELECT object_key, replace(doc ->> '$.model.winner', '_', ' ') AS model_title,
    format('{:.1f}%', round_even((doc ->> '$.model.test_recall')::DOUBLE * 100 * 10, 0) / 10 + 0) AS recall_text,
    format('{:.1f}%', round_even((doc ->> '$.model.precision')::DOUBLE * 100 * 10, 0) / 10 + 0) AS precision_text,
    round_even((doc ->> '$.model.f1_score')::DOUBLE * 1000, 0) / 1000 AS f1_score,
    len(json_keys(doc ->> '$.model.all_models'))::INTEGER AS candidates
FROM report_documents
WHERE model_title IS NOT NULL
