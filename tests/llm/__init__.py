"""Tests for the training text preprocessing operators. All text generated here is synthetic."""
