"""Whole jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``. Jobs that must
store their result write it under a fresh run folder (see :mod:`tabvec.workspace`) and
return the table read back, so the returned DataFrame is what a downstream reader sees.
"""
