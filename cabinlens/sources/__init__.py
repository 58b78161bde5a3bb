"""Readers of the survey tables and the stores that jobs write to."""
