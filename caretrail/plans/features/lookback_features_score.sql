SELECT * EXCLUDE death_in_next_window FROM $lookback_features
