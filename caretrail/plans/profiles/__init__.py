"""Data profiling for the clinical tables and the training table."""
