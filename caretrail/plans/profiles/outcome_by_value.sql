SELECT feature, feature_value, count(*) AS row_count, count(DISTINCT person_id) AS people,
    sum(death_in_next_window)::BIGINT AS deaths
FROM (
    SELECT person_id, death_in_next_window, coalesce(old, 0)::BIGINT AS old, outpatient_visit_count
    FROM $window_features_train
) UNPIVOT (feature_value FOR feature IN (old, outpatient_visit_count))
GROUP BY ALL
