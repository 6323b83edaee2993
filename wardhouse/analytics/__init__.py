"""Fact table analytics: time series, geographic rollups, indicator comparisons and approximate aggregates."""
