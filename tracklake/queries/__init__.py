"""Predefined queries over a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job use a scratch
lake and return what the job wrote or reported. The `*_sql` modules provide independent reference
implementations in DuckDB SQL, which the tests compare against.
"""
