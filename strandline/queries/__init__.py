"""Predefined jobs that run on a data directory containing the tables in `sources.tables`.

Each job takes `(spark, data_dir)` and returns a DataFrame. Any files it writes (an index, PAF text,
rejected rows) go to a new directory under `spark.checkpoint.dir`, whose path is logged.
To customize paths and options, call the underlying functions directly.
"""
