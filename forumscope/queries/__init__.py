"""Built-in queries: one function per analysis, taking a Spark session and a forum data directory.

Where a result can be expressed exactly, the ``<QUERY>_SQL`` constant next to the function holds
the equivalent DuckDB SQL, and the tests assert that both return the same rows. Queries that write
data take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
"""
