"""Parquet tables of a ledger deployment, read by name from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schema import to_ledger


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transfers table as the typed ledger (row_ord plus the 17 source columns)."""
    return to_ledger(read_table(spark, tables_dir, "transfers"))


def read_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watch_picks")


def read_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbooks")
