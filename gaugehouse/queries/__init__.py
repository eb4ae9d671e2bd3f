"""Predefined queries over a warehouse or a folder of Parquet tables.

Each takes `(spark, data_dir)` and returns a DataFrame. `data_dir` is treated as read-only: queries that write
use a new warehouse under `spark.checkpoint.dir`.
"""
