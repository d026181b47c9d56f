"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to scratch storage that lasts for
the lifetime of the application. Each ``*_sql`` module holds DuckDB reference queries for the
corresponding job module, and the tests compare job results against them.
"""
