"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take an ``output_dir``. Reruns with the same directory reuse completed
outputs. If it is omitted, jobs write to a new directory under ``spark.checkpoint.dir``.

Each ``_sql`` module holds DuckDB reference queries used to test the corresponding job module.
"""
