"""Data-quality checks and re-sent transfer detection over the whole ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.geometry import branch_is_valid
from ledgerflow.schema import SOURCE_COLUMNS
from ledgerflow.session import broadcast_if_small, cut_lineage

NULL_CHECKS = [
    ("null_ts", "ts"),
    ("null_amount", "amount"),
    ("null_purpose", "purpose"),
    ("null_sender_account", "sender_account"),
    ("null_receiver_account", "receiver_account"),
    ("null_sender_name", "sender_name"),
    ("null_receiver_name", "receiver_name"),
]


def _same_hash() -> Column:
    return F.xxhash64(*SOURCE_COLUMNS) == F.col("hash")


def _repeated_hashes(ledger: DataFrame) -> DataFrame:
    repeated = ledger.groupBy(F.xxhash64(*SOURCE_COLUMNS).alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    return broadcast_if_small(cut_lineage(repeated))


def first_copies(ledger: DataFrame) -> DataFrame:
    """The ledger without re-sent copies: of rows equal in all 17 source columns, the first stays."""
    repeated = _repeated_hashes(ledger)
    first = ledger.join(repeated, _same_hash(), "left_semi").groupBy(*SOURCE_COLUMNS).agg(F.min("row_ord").alias("row_ord"))
    return ledger.join(repeated, _same_hash(), "left_anti").unionByName(first)


def copy_groups(ledger: DataFrame) -> DataFrame:
    """Groups of rows equal in all 17 source columns (nulls equal): first, last row and size.

    Only rows whose hash occurs twice are compared in full, so mostly hashes are exchanged. A
    few groups may hold a single row: one whose hash equals another's by chance.
    """
    rows = ledger.join(_repeated_hashes(ledger), _same_hash(), "left_semi")
    return rows.groupBy(*SOURCE_COLUMNS).agg(
        F.min("row_ord").alias("first_row_ord"),
        F.max("row_ord").alias("last_row_ord"),
        F.count(F.lit(1)).alias("copies"),
    )


def duplicate_transfers(ledger: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all 17 source columns."""
    return copy_groups(ledger).where(F.col("copies") >= 2).select(
        "first_row_ord", "last_row_ord", "txn_id", "copies"
    )


def quality_report(ledger: DataFrame) -> DataFrame:
    """Thirteen (check, failing_rows) rows; a row may fail several checks."""
    checks = [(name, F.col(c).isNull()) for name, c in NULL_CHECKS]
    checks += [
        ("unlabelled_type", F.coalesce(~F.col("txn_type").isin("Debit", "Credit"), F.lit(True))),
        ("bad_sender_branch", ~branch_is_valid(F.col("sender_branch"))),
        ("bad_receiver_branch", ~branch_is_valid(F.col("receiver_branch"))),
        (
            "self_transfer",
            F.coalesce(F.col("sender_account") == F.col("receiver_account"), F.lit(False)),
        ),
        ("negative_amount", F.coalesce(F.col("amount") < 0, F.lit(False))),
    ]
    counts = ledger.agg(*[F.count_if(cond).alias(name) for name, cond in checks])
    stacked = counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("failing_rows")) for n, _ in checks])
        )
    )
    resent = copy_groups(ledger).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("failing_rows")
    ).select(F.lit("resent").alias("check"), "failing_rows")
    return stacked.unionByName(resent)
