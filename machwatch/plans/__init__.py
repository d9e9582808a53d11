"""Runnable jobs over a folder of tables.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
Parquet tables, and returns a DataFrame. Jobs that store results write them
under the session's shared work folder and return what they read back.
"""
