"""Data quality checks for supplier feeds, raw tables and the audit log."""
