"""Batch jobs.

Each job is a function that takes DataFrames and directories. It has a companion query with the
signature ``name(spark, data_dir)`` that runs the job on a directory of input tables, writes only to
scratch space, and returns the result.
"""
