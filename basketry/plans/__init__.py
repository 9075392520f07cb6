"""Batch jobs that write tables: ingest, load, report, merge and refresh."""
