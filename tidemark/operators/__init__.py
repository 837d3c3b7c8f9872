"""Source-agnostic DataFrame-to-DataFrame operators that take column names as arguments."""
