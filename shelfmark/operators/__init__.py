"""Reusable DataFrame transformations for the jobs. All are designed to tolerate key skew."""
