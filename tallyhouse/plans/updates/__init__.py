"""Incremental updates: merge records delivered after the export and report the resulting changes."""
