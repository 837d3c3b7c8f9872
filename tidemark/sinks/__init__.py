"""Destinations: Parquet tables with exactly-once batch writes, built-in progress tracking and a quarantine."""
