"""Predefined pipelines that run the jobs on a directory of recorded feeds.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write
tables use a new warehouse under ``spark.checkpoint.dir`` and never modify their input.
Streaming plans replay their feed in segments, stopping and resuming the job between segments.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries for the tests.
"""
