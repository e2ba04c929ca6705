"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations, followed by the entry points that run them on a
directory. An entry point takes a SparkSession and a path, and returns its result as a DataFrame.
"""
