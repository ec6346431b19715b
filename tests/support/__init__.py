"""Synthetic test data and pure-Python reference implementations for verifying the Spark jobs."""
