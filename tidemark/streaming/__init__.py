"""Structured Streaming ingestion from landed files into destinations."""
