"""Jobs: each function takes (spark, data_dir) and returns the job's DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.
"""
