"""Named queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

Each module has a matching `_sql` module with equivalent DuckDB reference queries for the tests.
"""
