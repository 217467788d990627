"""Runnable jobs: each reads a folder of ledger tables and returns or writes results.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``transfers.parquet``, ``watch_picks.parquet`` and ``workbooks.parquet``.
"""
