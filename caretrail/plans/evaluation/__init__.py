"""Evaluation curves and metrics for risk scores."""
