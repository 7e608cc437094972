"""Runnable jobs: each reads the planning tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir, **parameters)``; ``tables_dir`` holds one
Parquet dataset per table, named after the table.
"""
