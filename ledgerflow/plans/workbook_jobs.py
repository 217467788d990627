"""Workbook ingest jobs: typed ledger rows, the quarantine, time parsing and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import workbook_rows as wr
from ledgerflow.session import cut_lineage, work_path
from ledgerflow.sources.tables import read_workbooks
from ledgerflow.sources.workbooks import raw_sheet_rows


def _parsed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(workbooks, raw cells of the newest versions, typed rows).

    The raw cells are materialised once, so files are read by Python only once even
    when a job needs both rows and rejects.
    """
    workbooks = read_workbooks(spark, tables_dir)
    raw = cut_lineage(wr.latest_raw(workbooks))
    return workbooks, raw, wr.typed_rows(raw)


def workbook_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed rows to ``ledger`` and rejects to ``quarantine`` in out_dir; returns the ledger.

    out_dir is new to each run, so a run after a stop never adds a row twice.
    """
    _, raw, typed = _parsed(spark, tables_dir)
    out = out_dir or work_path(spark, "workbook_ingest")
    wr.rejects(raw, typed).write.parquet(f"{out}/quarantine")
    wr.ingested(typed).write.parquet(f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger")


def workbook_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, raw, typed = _parsed(spark, tables_dir)
    return wr.rejects(raw, typed)


def workbook_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wr.inventory(*_parsed(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wr.parsed_times(_parsed(spark, tables_dir)[2])


def workbook_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that a branch changed, added or removed with each newer version of a workbook."""
    workbooks = read_workbooks(spark, tables_dir)
    return wr.version_changes(workbooks, cut_lineage(raw_sheet_rows(workbooks)))
