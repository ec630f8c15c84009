"""Exports to downstream systems, in formats that the loaders can read."""
