"""Predefined jobs and reports over the clinical tables.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
output also accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
