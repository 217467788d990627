"""Streaming jobs run over a table folder: the transfers or workbooks file is the stream.

Each call processes all input that has arrived and returns the resulting table. With the
state_dir of an earlier call it goes on where that one stopped; without, it starts in a fresh
folder below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import work_path
from ledgerflow.sources.tables import read_picks, table_path
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sources import single_file_glob


def _source(tables_dir: str, name: str) -> str:
    return single_file_glob(table_path(tables_dir, name))


def stream_account_totals(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return jobs.stream_account_totals(spark, _source(tables_dir, "transfers"), state_dir or work_path(spark, "stream_account_totals"))


def stream_kpi_totals(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return jobs.stream_kpi_totals(
        spark, _source(tables_dir, "transfers"), read_picks(spark, tables_dir), state_dir or work_path(spark, "stream_kpi_totals")
    )


def stream_daily_candles(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return jobs.stream_daily_candles(spark, _source(tables_dir, "transfers"), state_dir or work_path(spark, "stream_daily_candles"))


def stream_account_sessions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return jobs.stream_account_sessions(spark, _source(tables_dir, "transfers"), state_dir or work_path(spark, "stream_account_sessions"))


def workbook_stream_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    ledger, _ = jobs.stream_workbook_upsert(spark, _source(tables_dir, "workbooks"), state_dir or work_path(spark, "workbook_stream_upsert"))
    return ledger
