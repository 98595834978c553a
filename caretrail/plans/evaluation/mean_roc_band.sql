WITH points AS (
    SELECT DISTINCT fold, score,
        sum(label) OVER downward AS tp, sum(1 - label) OVER downward AS fp,
        sum(label) OVER (PARTITION BY fold) AS p, sum(1 - label) OVER (PARTITION BY fold) AS n
    FROM (SELECT *, (person_id % 3 + 3) % 3 AS fold FROM $age_scores)
    WINDOW downward AS (PARTITION BY fold ORDER BY score DESC)
),
segments AS (
    SELECT *, lag(tp, 1, 0) OVER downward AS tp0, lag(fp, 1, 0) OVER downward AS fp0
    FROM points
    WHERE p > 0 AND n > 0
    WINDOW downward AS (PARTITION BY fold ORDER BY score DESC)
),
readings AS (
    SELECT fold, point::INTEGER AS point,
        max(CASE
            WHEN point = 0 THEN 0
            WHEN fp = fp0 THEN tp / p
            ELSE (tp0 + (tp - tp0) * (point * n - 99 * fp0) / (99 * (fp - fp0))) / p
        END) AS tpr
    FROM segments
    JOIN range(100) AS grid (point) ON point * n BETWEEN 99 * fp0 AND 99 * fp
    GROUP BY ALL
),
band AS (
    SELECT point, point / 99 AS fpr, avg(tpr) AS mean_tpr, stddev_pop(tpr) AS std_tpr
    FROM readings
    GROUP BY point
),
areas AS (SELECT sum((fp - fp0) / n * (tp + tp0) / p / 2) AS area FROM segments GROUP BY fold)
SELECT *,
    greatest(mean_tpr - std_tpr, 0) AS lower,
    least(mean_tpr + std_tpr, 1) AS upper,
    (SELECT (sum(mean_tpr) - 0.5) / 99 FROM band) AS mean_auc,
    (SELECT stddev_pop(area) FROM areas) AS std_auc
FROM band
