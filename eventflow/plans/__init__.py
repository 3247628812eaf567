"""Named jobs over the shop's feeds.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns its result.  Where plain SQL
can state the same result, a ``*_SQL`` constant beside the job holds it;
the test suite runs that SQL in DuckDB over the same tables and compares.
"""
