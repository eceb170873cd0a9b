"""Runnable jobs over a folder of order-history tables: each takes ``(spark, data_dir)``."""
