"""Whole-ledger jobs: typed load, per-account figures, shares, pick lists and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import labels
from ledgerflow.operators import accounts, approx, candles, geo, legs, metrics, monitoring, picklists, quality
from ledgerflow.operators.legs import RECEIVER, SENDER
from ledgerflow.session import work_path
from ledgerflow.sources.tables import read_ledger


def ledger_load(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the transfers table as the typed ledger to out_path, a new folder, and read it back.

    Fails naming a missing or unreadable column before any task starts, so nothing is written.
    """
    ledger = read_ledger(spark, tables_dir)
    path = out_path or work_path(spark, "ledger")
    ledger.write.parquet(path)
    return spark.read.parquet(path)


LEG_COLUMNS = [
    "row_ord", "side", "account", "name", "phone", "account_type", "branch", "balance",
    "counterparty_account", "counterparty_branch", "ts", "amount", "txn_type",
]


def account_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.account_legs(read_ledger(spark, tables_dir)).select(*LEG_COLUMNS)


def account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.account_totals(accounts.ledger_legs(read_ledger(spark, tables_dir), attributes=["account"], counterparty=[])).select(
        "account", "total_sent", "total_received", "count_sent", "count_received"
    )


def branch_totals_sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.branch_totals(accounts.ledger_legs(read_ledger(spark, tables_dir), attributes=["account"]), SENDER)


def branch_totals_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.branch_totals(accounts.ledger_legs(read_ledger(spark, tables_dir), attributes=["account"]), RECEIVER)


def ledger_account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.ledger_account_summary(read_ledger(spark, tables_dir))


def ledger_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.category_shares(read_ledger(spark, tables_dir), [])


def ledger_daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.ledger_candles(read_ledger(spark, tables_dir))


def day_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, tables_dir).select("row_ord", F.col("ts").cast("date").alias("day"))


def balances_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_ledger(spark, tables_dir)
    return ledger.select(
        "row_ord",
        (F.col("sender_balance") - F.col("amount")).alias("sender_after"),
        (F.col("receiver_balance") + F.col("amount")).alias("receiver_after"),
    )


def type_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, tables_dir).select(
        "row_ord", labels.type_label(F.col("txn_type")).alias("type_label")
    )


def purpose_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, tables_dir).select(
        "row_ord", labels.purpose_label(F.col("purpose")).alias("purpose_label")
    )


def branch_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.branch_coordinates(read_ledger(spark, tables_dir))


def distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return picklists.pick_list(read_ledger(spark, tables_dir), "name")


def distinct_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return picklists.pick_list(read_ledger(spark, tables_dir), "phone")


def distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return picklists.pick_list(read_ledger(spark, tables_dir), "account")


def ledger_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(read_ledger(spark, tables_dir))


def duplicate_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_transfers(read_ledger(spark, tables_dir))


def approx_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_category_shares(read_ledger(spark, tables_dir))


def velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.velocity_alerts(read_ledger(spark, tables_dir))


def counterparty_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.counterparty_concentration(read_ledger(spark, tables_dir))


def pass_through_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.pass_through_accounts(read_ledger(spark, tables_dir))
