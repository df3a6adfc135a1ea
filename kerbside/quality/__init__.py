"""Data quality: audits of stored tables, and metrics and profiles of the raw records."""
