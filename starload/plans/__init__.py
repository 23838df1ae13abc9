"""Batch jobs, grouped by purpose.

Each job takes a SparkSession and the directory of the landed tables, and returns a DataFrame. Jobs
that write output also take a `target` directory, which defaults to scratch space that lasts for
the lifetime of the application. Jobs never modify the landed tables.
"""
