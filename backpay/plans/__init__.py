"""Batch jobs.

Each job is a function that takes a SparkSession and a directory of input tables and returns its main
result. Jobs that write output accept ``out_dir``, and jobs that may encounter invalid data accept ``strict``.
"""
