"""Built-in queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries wire the input tables to an operator or job and contain no business logic. A job that writes
tables gets a new warehouse in the shared directory. The files in `sql/` are equivalent DuckDB queries
that the tests use as reference implementations.
"""
