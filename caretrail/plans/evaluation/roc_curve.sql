WITH points AS (
    SELECT 0 AS point, NULL AS threshold, 0 AS true_positives, 0 AS false_positives
    UNION
    SELECT dense_rank() OVER downward, score,
        sum(label) OVER downward::BIGINT, sum(1 - label) OVER downward::BIGINT
    FROM $age_scores
    WINDOW downward AS (ORDER BY score DESC)
)
SELECT *,
    true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
    false_positives / nullif(max(false_positives) OVER (), 0) AS fpr
FROM points
