WITH compared AS (
    SELECT feature,
        CASE
            WHEN count(*) = 2 THEN 'kept'
            WHEN min(file_name) = 'allow_list.txt' THEN 'dropped'
            ELSE 'added'
        END AS status
    FROM $listed_features
    WHERE file_name IN ('allow_list.txt', 'selected_list.txt')
    GROUP BY feature
)
SELECT feature, split_part(feature, '_', 1) AS domain, status, count(DISTINCT person_id) AS people
FROM compared
LEFT JOIN $event_indicators USING (feature)
GROUP BY ALL
