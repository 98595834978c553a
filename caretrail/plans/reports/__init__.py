"""Counts, rankings and histograms of people, visits and deaths."""
