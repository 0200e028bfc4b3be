"""Batch jobs.

Every job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write output also take
``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
DuckDB reference queries that the tests compare job results against; no job uses them.
"""
