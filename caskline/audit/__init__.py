"""Read-only data quality checks that report problems in files, loads and tables."""
