"""Reusable column functions and DataFrame helpers."""
