"""Batch jobs for the studies, composed from the operators.

Each job takes a SparkSession and the directory of the source tables, and returns its main result.
Jobs that write tables also take an `output_dir`; see `strataframe.plans.outputs`.
"""
