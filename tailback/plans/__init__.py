"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write or stream use a new directory under ``spark.checkpoint.dir`` and return the
written output. Where a query has a SQL equivalent, it is defined alongside as ``<NAME>_SQL``.
"""
