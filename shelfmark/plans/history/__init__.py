"""Maintenance jobs and point-in-time queries for the SCD Type 2 history tables."""
