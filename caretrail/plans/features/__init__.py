"""Feature tables, cohorts and their audits."""
