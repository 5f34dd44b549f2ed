"""The queries and whole jobs, each a composition of the shared operators.

Every query has a function over DataFrames (for use inside other
pipelines) and a ``*_from_tables(spark, tables_dir)`` runner that reads the
landed Parquet tables under ``tables_dir``. Where a query's answer can be
stated in plain SQL, a ``*_SQL`` constant beside it gives that SQL (DuckDB
dialect, over views named after the tables); the tests compare both.
"""
