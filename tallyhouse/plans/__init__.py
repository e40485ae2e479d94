"""Sales analytics, organized into one package per subject area.

In each package, the topic modules define DataFrame transformations, `jobs` runs them on the tables
in a data folder, and `sql/` holds an independent DuckDB reference query for testing each result.
"""
