"""Handwritten test data and pure Python reference implementations of the jobs."""
