-- uses: scored_rows, boosted_margins
WITH predictions AS (
    SELECT row_id, 'Logistic_Regression' AS model_name, round(margin, 9) > 0 AS predicted FROM scored_rows
    UNION ALL
    SELECT row_id, 'Boosted_Trees', round(margin, 9) > 0 FROM boosted_margins
), evaluated AS (
    SELECT client_id, model_name, count(*) AS n_rows,
        2 * count(*) FILTER (predicted AND churned = 1) / greatest(count(*) FILTER (predicted) + sum(churned), 1)
            AS f1_score,
        count(*) FILTER (predicted AND churned = 1) / greatest(sum(churned), 1) AS recall_score
    FROM checked_members JOIN predictions USING (row_id)
    WHERE labelled
    GROUP BY client_id, model_name
)
SELECT *,
    row_number() OVER (PARTITION BY client_id ORDER BY f1_score DESC, model_name DESC) = 1 AS wins_by_f1,
    row_number() OVER (PARTITION BY client_id ORDER BY recall_score DESC, model_name DESC) = 1 AS wins_by_recall
FROM evaluated
