"""Runnable queries and jobs.

Each takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
output also accept an `output_dir`, which defaults to a scratch directory.
"""
