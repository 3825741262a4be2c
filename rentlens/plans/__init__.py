"""Jobs and named queries, which connect sources, operators and sinks.

A job (``run_*``) takes explicit input and output paths and returns a small report. A named query
takes ``(spark, data_dir)``, reads ``<table>.parquet`` from that directory and returns a DataFrame.
Queries never modify ``data_dir``; any writes go to scratch storage.

Each ``*_sql`` module defines equivalent queries in DuckDB SQL, and the tests compare the results.
"""
