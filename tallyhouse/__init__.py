"""Sales and subscription analytics on Spark, from messy CSV exports to a validated data mart and reports."""

__version__ = "0.1.0"
