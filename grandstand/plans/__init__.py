"""Batch jobs and reports on fan events.

Each has two forms: a DataFrame transformation that works with any source, and an entry point
taking ``(spark, data_dir)`` that applies it to the Parquet tables in one directory.
"""
