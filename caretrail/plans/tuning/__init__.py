"""Feature selection and hyperparameter tuning by cross-validation and search."""
