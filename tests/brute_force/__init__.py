"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""
