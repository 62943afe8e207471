"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Where available, the equivalent DuckDB SQL over the same tables follows the query, and the tests compare
their results. Queries that write data use a new lake in the session's shared directory.
"""
