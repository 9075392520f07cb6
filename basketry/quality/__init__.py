"""Data quality checks that surface problems before they affect reports."""
