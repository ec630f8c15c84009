"""Catalog jobs: attribute normalization, name resolution and product linking."""
