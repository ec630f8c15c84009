"""Feed ingestion: raw table appends, history merges, audit logging and restart recovery."""
