"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write also take an ``output_dir``, under which every run publishes a new release.
"""
