"""Loading, cleaning and joining the clinical tables."""
