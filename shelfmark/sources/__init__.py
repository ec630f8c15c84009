"""I/O for feed files, stored tables and their directories."""
