-- uses: scored_rows
SELECT client_id,
    count(*) FILTER (margin > 0 AND churned = 1) AS tp,
    count(*) FILTER (margin > 0 AND churned = 0) AS fp,
    count(*) FILTER (margin <= 0 AND churned = 1) AS fn,
    count(*) FILTER (margin <= 0 AND churned = 0) AS tn,
    tp / greatest(tp + fp, 1) AS precision_score,
    tp / greatest(tp + fn, 1) AS recall_score,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2_score
FROM scored_rows
WHERE labelled
GROUP BY client_id
