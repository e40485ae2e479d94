"""Data I/O: input tables, CSV files, persisted tables and working directories."""
