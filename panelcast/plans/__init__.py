"""Whole jobs: each takes ``(spark, data_dir)``, reads the input tables from
``data_dir`` and returns its result as a DataFrame."""
