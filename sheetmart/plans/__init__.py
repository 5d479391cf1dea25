"""Whole jobs over a folder of input tables.

Every job function takes ``(spark, data_dir)`` and returns a DataFrame; the
folder holds one Parquet table per input, named ``{table}.parquet``.
"""
