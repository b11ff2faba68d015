"""Runnable jobs: one function per published query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Jobs that publish
tables, land files or keep checkpoints do so under the session's shared folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run.
"""
