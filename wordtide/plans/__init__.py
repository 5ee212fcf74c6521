"""Named queries over a directory of landed tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write logs or tables
use a new workspace in the cluster's shared directory. Where the result can be expressed in SQL, a
DuckDB reference statement is defined next to the query, and the tests compare their results.
"""
