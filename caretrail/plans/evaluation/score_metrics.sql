WITH steps AS (
    SELECT recall - lag(recall) OVER (ORDER BY point) AS width,
        "precision" AS reached, lag("precision") OVER (ORDER BY point) AS previous
    FROM $precision_recall_curve
)
SELECT count(*) AS examples,
    count(*) FILTER (label = 1) AS positives,
    avg(((score > 0.5) <> (label = 1))::INTEGER) AS error_rate,
    avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss,
    (SELECT sum(width * reached) FROM steps) AS average_precision,
    (SELECT sum(width * (reached + previous) / 2) FROM steps) AS pr_area
FROM $age_scores
