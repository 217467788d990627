"""Cheap estimates: HyperLogLog distinct counts and sketched frequent categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.metrics import DIMENSIONS
from ledgerflow.operators.selection import active_cases

# HyperLogLog++ relative standard deviation; 5% bounds hold at five sigma.
DISTINCT_RSD = 0.01

# At most 125 values can reach a share of 0.008. A sketch that tracks this many values errs
# by less than 0.0005 of the rows, inside the margin between what must and must not be listed.
TOP_VALUES = 125
TRACKED_VALUES = 10_000
KEEP_SHARE = 0.009


def approx_involved_accounts(sel: DataFrame, picks: DataFrame) -> DataFrame:
    """Estimated distinct accounts per active case; a null account counts as one."""
    accounts = sel.select(
        "case_id", F.explode(F.array("sender_account", "receiver_account")).alias("account")
    )
    est = accounts.groupBy("case_id").agg(
        (
            F.approx_count_distinct("account", DISTINCT_RSD)
            + F.max(F.col("account").isNull().cast("int"))
        ).alias("approx_accounts")
    )
    return active_cases(picks).join(est, "case_id", "left").select(
        "case_id", F.coalesce("approx_accounts", F.lit(0)).cast("bigint").alias("approx_accounts")
    )


def approx_category_shares(ledger: DataFrame) -> DataFrame:
    """Frequent values (share about 1% or more) per dimension with estimated shares.

    One pass over all rows, with a frequent-items sketch per dimension.
    """
    tops = [
        F.expr(f"approx_top_k({dimension}, {TOP_VALUES}, {TRACKED_VALUES})").alias(dimension)
        for dimension in DIMENSIONS
    ]
    found = ledger.agg(F.count(F.lit(1)).alias("_total"), *tops)
    listed = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("top")) for d in DIMENSIONS])
    return (
        found.select("_total", F.inline(listed)).select("_total", "dimension", F.inline("top"))
        .select("dimension", F.col("item").alias("value"), (F.col("count") / F.col("_total")).alias("approx_share"))
        .where(F.col("approx_share") >= KEEP_SHARE)
    )
