"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run jobs write their outputs to a new directory under ``spark.checkpoint.dir``. Where a
query has equivalent reference SQL, it is in ``sql/`` under the query's name. The *studies* that some
queries refer to are in :mod:`vitalpanel.jobs.studies`.
"""
