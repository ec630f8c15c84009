"""Exact and approximate summary reports over the raw tables."""
