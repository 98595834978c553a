"""Incremental table updates from feeds and batch deliveries."""
