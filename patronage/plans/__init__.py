"""Batch jobs.

Every job takes ``(spark, source)`` and returns a DataFrame, where ``source`` is the directory of
input tables. Jobs that write output also take a ``target`` directory or workspace. If it is
omitted, they write to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain DuckDB reference queries that the tests compare with the job output.
"""
