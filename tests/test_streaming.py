"""Streaming jobs over several arriving files, stopped and restarted part-way."""

import datetime as dt
import os

from pyspark.sql import functions as F

from table_sets import tables
from ledgerflow.operators import accounts, candles, metrics, selection
from ledgerflow.schema import to_ledger
from ledgerflow.streaming import jobs
from sql_check import spark_rows
from xlsx_writer import workbook
from test_workbooks import row, sheet


def _split(spark, scratch, parts=4):
    """Write the transfers as `parts` files in arrival order; return (folder, files)."""
    src = spark.read.parquet(os.path.join(tables("sf0.001"), "transfers.parquet"))
    lo, hi = src.agg(F.min("row_ord"), F.max("row_ord")).first()
    step = (hi - lo) // parts + 1
    files = []
    for i in range(parts):
        path = os.path.join(scratch, "staged", f"part-{i}")
        src.where((F.col("row_ord") >= lo + i * step) & (F.col("row_ord") < lo + (i + 1) * step)).coalesce(1).write.parquet(path)
        files.append([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")][0])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    return src, landing, files


def _arrive(files, landing, upto):
    for i, f in enumerate(files[:upto]):
        target = os.path.join(landing, f"batch-{i}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


def test_account_totals_survive_restart(spark, scratch):
    src, landing, files = _split(spark, scratch)
    state = os.path.join(scratch, "state")
    _arrive(files, landing, 2)
    jobs.stream_account_totals(spark, landing, state, files_per_batch=1)
    _arrive(files, landing, 4)
    got = jobs.stream_account_totals(spark, landing, state, files_per_batch=1)
    expected = accounts.account_totals(accounts.ledger_legs(to_ledger(src))).select(*got.columns)
    assert spark_rows(got) == spark_rows(expected)
    # a rerun with nothing new changes nothing
    again = jobs.stream_account_totals(spark, landing, state, files_per_batch=1)
    assert spark_rows(again) == spark_rows(expected)


def test_kpi_totals_match_batch(spark, scratch):
    src, landing, files = _split(spark, scratch)
    picks = spark.read.parquet(os.path.join(tables("sf0.001"), "watch_picks.parquet"))
    state = os.path.join(scratch, "state")
    _arrive(files, landing, 3)
    jobs.stream_kpi_totals(spark, landing, picks, state, files_per_batch=2)
    _arrive(files, landing, 4)
    got = jobs.stream_kpi_totals(spark, landing, picks, state, files_per_batch=2)
    expected = metrics.case_figures(selection.select_transactions(to_ledger(src), picks), picks)
    assert spark_rows(got) == spark_rows(expected)


def test_daily_candles_follow_arrival_order(spark, scratch):
    src, landing, files = _split(spark, scratch)
    state = os.path.join(scratch, "state")
    _arrive(files, landing, 1)
    jobs.stream_daily_candles(spark, landing, state, files_per_batch=1)
    _arrive(files, landing, 4)
    got = jobs.stream_daily_candles(spark, landing, state, files_per_batch=1)
    expected = candles.candles(to_ledger(src), [], F.col("row_ord"), carry=["row_ord"])
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))


def test_workbook_upsert_keeps_newest_version(spark, scratch):
    # Versions arrive out of order: the newest first, then an older one that must not win.
    versions = [
        (1, "a.xlsx", dt.datetime(2024, 3, 1), workbook(sheet([row(3, 45292.5, 30.0)]))),
        (2, "b.xlsx", dt.datetime(2024, 1, 1), workbook(sheet([row(4, 45292.5, 40.0), row(5, 45292.5, "$1")]))),
        (3, "a.xlsx", dt.datetime(2024, 1, 1), workbook(sheet([row(1, 45292.5, 10.0), row(2, 45292.5, 20.0)]))),
        (4, "b.xlsx", dt.datetime(2024, 2, 1), workbook(sheet([row(6, 45292.5, 60.0)]))),
    ]
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    schema = "file_id long, file_name string, modified_at timestamp_ntz, size_bytes long, content binary"
    for i, (fid, name, mod, content) in enumerate(versions):
        spark.createDataFrame([(fid, name, mod, len(content), content)], schema).coalesce(1).write.parquet(
            os.path.join(landing, f"upload-{i}")
        )
        ledger, quarantine = jobs.stream_workbook_upsert(spark, os.path.join(landing, "*"), state)
    got = sorted((r.source_file, r.txn_id) for r in ledger.collect())
    assert got == [("a.xlsx", 3), ("b.xlsx", 6)]
    assert quarantine.count() == 0
