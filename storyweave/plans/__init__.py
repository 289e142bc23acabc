"""Predefined jobs and queries.

Each query takes a SparkSession and the input data directory, and returns a DataFrame. Queries that
write tables also take an `output` directory, which defaults to the shared scratch directory.
"""
