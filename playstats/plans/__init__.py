"""Predefined jobs that run on a directory of input tables.

Each plan is a function that takes `(spark, data_dir)` and returns a DataFrame; any other parameters
configure the job. Plans that write tables take a `work_dir` for their output and checkpoints, which
defaults to a new directory under `spark.checkpoint.dir`.
"""
