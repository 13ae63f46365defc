"""Predefined queries that run each job and report against a snapshot. Each takes ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per table and is never modified: jobs write to a new warehouse
under ``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB
SQL, which the tests use as a reference.
"""
