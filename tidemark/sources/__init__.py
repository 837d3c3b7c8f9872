"""Source table definitions for each service, and parsing of landed API responses into typed rows."""
