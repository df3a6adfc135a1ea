"""Application log storage, routing by level, and troubleshooting reports."""
