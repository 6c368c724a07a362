"""Reusable DataFrame operators for the athlete jobs."""
