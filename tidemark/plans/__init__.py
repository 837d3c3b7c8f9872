"""End-to-end pipelines that sync destinations from a table specification."""
