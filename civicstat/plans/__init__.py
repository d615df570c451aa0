"""The registered jobs. Each is a function of ``(spark, source_dir)`` returning a DataFrame.

``source_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""
