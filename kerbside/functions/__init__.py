"""Scalar and aggregate expressions that use only built-in Spark functions."""
