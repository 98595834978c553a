SELECT * EXCLUDE death_in_next_window FROM $history_features
