-- The rank-sum form of the area: tied scores share the mean of their ranks.
WITH grouped AS (
    SELECT label, score, unnest(['all', 'year', 'care_site']) AS dimension,
        unnest([NULL, year(visit_start_date), care_site_id]) AS group_value
    FROM $age_scores
),
ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank
    FROM grouped
    WINDOW upward AS (PARTITION BY dimension, group_value ORDER BY score)
)
SELECT dimension, group_value,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY dimension, group_value
