"""Query plans over a data folder: each function takes ``(spark, data_dir)``.

``data_dir`` holds the raw deliveries (``readings.parquet``,
``late_readings.parquet``) and the registers (``runs.parquet``,
``robots.parquet``). Every function returns a lazy DataFrame, except where a
result must be stored first (sinks and jobs), in which case it returns the
stored table read back.
"""
