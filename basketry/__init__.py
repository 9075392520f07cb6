"""Grocery-basket analytics on Spark: from CSV exports to a lake, a star schema and reports."""
