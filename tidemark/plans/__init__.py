"""Jobs: each reads whole input tables from a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per input (``<data_dir>/<table>.parquet``).
"""
