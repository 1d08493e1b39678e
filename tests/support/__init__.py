"""Synthetic test tables and comparison helpers."""
