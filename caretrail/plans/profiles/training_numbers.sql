-- Every numeric value of the training table, apart from its keys.
FROM (
    SELECT person_id, window_id,
        COLUMNS(
            lambda name: name NOT LIKE '%list' AND name NOT IN ('person_id', 'window_id', 'race_concept_name')
        )::DOUBLE
    FROM $window_features_train
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (person_id, window_id))))
