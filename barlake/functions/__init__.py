"""Reusable column expressions: window shapes, recurrences and metrics."""
