"""Synthetic test tables, naive reference implementations of the jobs, and row comparison helpers."""
