"""Runnable jobs, grouped by subject.

A job is a function ``(spark, data_dir)`` that reads the tables in ``data_dir`` and returns its
result. Jobs that also write data take an ``output_dir`` and write each output to its own
subdirectory; the default is a new directory under ``spark.checkpoint.dir``.

The ``.sql`` file named after a job is its reference implementation in plain, unoptimised DuckDB
SQL. It documents the job, and the tests compare the job's result against it.
"""
