"""Parquet readers and writers for inputs and results at any Hadoop-compatible URI."""
