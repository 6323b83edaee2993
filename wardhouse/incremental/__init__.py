"""Incremental table maintenance and revision tracking for observations."""
