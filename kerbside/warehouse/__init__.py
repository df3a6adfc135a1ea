"""Warehouse table definitions and Parquet storage with atomic multi-table transactions."""
