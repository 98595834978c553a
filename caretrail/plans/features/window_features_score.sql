SELECT * EXCLUDE death_in_next_window
FROM $window_features_train
QUALIFY window_id = max(window_id) OVER (PARTITION BY person_id)
