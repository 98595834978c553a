"""Per-patient feature tables, cohorts and their encodings."""
