"""Jobs: each takes ``(spark, folder)`` with the tables as ``<name>.parquet`` and returns a DataFrame."""
