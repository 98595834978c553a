"""Readers and writers for clinical tables, external deliveries, auxiliary files and job outputs."""
