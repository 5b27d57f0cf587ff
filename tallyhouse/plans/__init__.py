"""Batch jobs that run data quality checks, write tables and audit the written data."""
