"""Ready-to-run jobs. Each takes ``(spark, tables_dir)``, where ``tables_dir``
holds the input tables as ``<name>.parquet``, and returns a DataFrame.

Several modules also carry reference SQL (DuckDB dialect, over views named
like the input tables) stating what a job returns; the tests compare each job
with its SQL.
"""
