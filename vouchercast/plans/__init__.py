"""Batch jobs.

Every job takes a session and a ``source`` (see ``sources.tables.Source``) and returns a DataFrame.
Jobs that write output also take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.

Modules ending in ``_sql`` contain DuckDB SQL reference implementations of the corresponding jobs.
The SQL is written independently of the Spark code, and the tests compare their results.
"""
