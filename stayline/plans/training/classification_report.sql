-- uses: scored_rows
WITH classes AS (
    SELECT client_id, class,
        count(*) FILTER (predicted = class AND churned = class) AS hits,
        count(*) FILTER (churned = class) AS support,
        hits / greatest(count(*) FILTER (predicted = class), 1) AS p,
        hits / greatest(support, 1) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, (margin > 0)::INTEGER AS predicted, unnest([0, 1]) AS class FROM scored_rows WHERE labelled)
    GROUP BY client_id, class
)
SELECT client_id, class::VARCHAR AS entry, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL
SELECT client_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY client_id
UNION ALL
SELECT client_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
    sum(support)::BIGINT
FROM classes GROUP BY client_id
UNION ALL
SELECT client_id, 'accuracy', sum(hits) / sum(support) AS correct, correct, correct, sum(support)::BIGINT
FROM classes GROUP BY client_id
