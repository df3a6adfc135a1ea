"""Batch jobs that load source files through staging into the core tables, and export them."""
