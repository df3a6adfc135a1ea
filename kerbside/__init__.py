"""Kerbside: ingest ride bookings into a normalized warehouse and analyse them, all on Spark."""

__version__ = "0.1.0"
