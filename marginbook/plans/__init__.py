"""Batch jobs. Each takes a SparkSession and the input tables, and returns its result as a DataFrame.

Jobs that write output also accept a `location`, which defaults to a new directory under the shared checkpoint
directory. Each package's `sql` module provides plain SQL reference implementations for the tests.
"""
