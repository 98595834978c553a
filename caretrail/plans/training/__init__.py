"""Risk model training, scoring and explainability."""
