"""Batch jobs.

Every job takes a SparkSession and the directory of the raw extracts, and returns a DataFrame. Jobs
that write output also take ``output_dir``, which defaults to a new directory in the shared scratch
space.
"""
