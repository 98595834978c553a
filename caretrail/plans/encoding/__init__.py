"""Encodings, export formats and dataset splits for the feature tables."""
