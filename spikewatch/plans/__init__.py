"""Named queries over an archive of recorded logs.

Each takes a SparkSession and the archive directory and returns a DataFrame. Queries that run a job or
a stream use a new workspace under ``spark.checkpoint.dir`` and never modify the archive. If a query
``name`` can be expressed in SQL, its module also defines the equivalent DuckDB statement ``NAME_SQL``.
"""
