"""Training, tuning, explaining and applying risk models with MLlib."""
