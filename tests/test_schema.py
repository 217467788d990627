"""The typed ledger load validates presence and types and writes nothing on failure."""

import os

import pytest
from pyspark.sql import functions as F

from table_sets import tables
from ledgerflow.plans import ledger_reports
from ledgerflow.schema import LEDGER_COLUMNS, LedgerSchemaError, to_ledger


def _copy(spark, scratch, df):
    path = os.path.join(scratch, "tables")
    df.write.parquet(os.path.join(path, "transfers.parquet"))
    return path


def test_load_keeps_every_row(spark):
    src = spark.read.parquet(os.path.join(tables("sf0.001"), "transfers.parquet"))
    out = ledger_reports.ledger_load(spark, tables("sf0.001"))
    assert out.columns == LEDGER_COLUMNS
    assert out.count() == src.count()


def test_missing_column_is_named(spark, scratch):
    src = spark.read.parquet(os.path.join(tables("sf0.001"), "transfers.parquet")).drop("purpose")
    folder = _copy(spark, scratch, src)
    out_path = os.path.join(scratch, "ledger")
    with pytest.raises(LedgerSchemaError, match="'purpose'"):
        ledger_reports.ledger_load(spark, folder, out_path)
    assert not os.path.exists(out_path)


def test_unreadable_type_is_named(spark):
    src = spark.read.parquet(os.path.join(tables("sf0.001"), "transfers.parquet"))
    with pytest.raises(LedgerSchemaError, match="'amount'"):
        to_ledger(src.withColumn("amount", F.col("amount").cast("string")))
    with pytest.raises(LedgerSchemaError, match="'ts'"):
        to_ledger(src.withColumn("ts", F.col("ts").cast("string")))


def test_ledger_load(spark, scratch):
    out_path = os.path.join(scratch, "ledger")
    written = ledger_reports.ledger_load(spark, tables("sf0.001"), out_path)
    assert written.count() == spark.read.parquet(os.path.join(tables("sf0.001"), "transfers.parquet")).count()
