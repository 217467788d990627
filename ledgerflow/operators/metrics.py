"""Headline figures and category shares, per case or over the whole ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.selection import active_cases, involved_accounts
from ledgerflow.session import broadcast_if, fits_broadcast

TOTAL = "decimal(28,2)"
DIMENSIONS = ["purpose", "txn_type", "sender_name", "receiver_name"]


def case_figures(sel: DataFrame, picks: DataFrame) -> DataFrame:
    """txn_count, total_amount and involved_accounts per active case; 0 when nothing matched."""
    counts = sel.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_amount"),
    )
    accounts = involved_accounts(sel).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("involved_accounts")
    )
    return (
        active_cases(picks)
        .join(counts, "case_id", "left")
        .join(accounts, "case_id", "left")
        .select(
            "case_id",
            F.coalesce("txn_count", F.lit(0).cast("bigint")).alias("txn_count"),
            F.coalesce("total_amount", F.lit(0)).cast(TOTAL).alias("total_amount"),
            F.coalesce("involved_accounts", F.lit(0).cast("bigint")).alias("involved_accounts"),
        )
    )


def unpivot_dimensions(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        F.inline(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])
        ),
    )


def category_shares(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row count and share per dimension value (null is a value), grouped by keys.

    All four dimensions come from one scan. The per-group totals are joined back on
    (keys, dimension), so no window has to hold a whole dimension in one task. They are
    shipped to the counts if the groups, which are counted first, are few enough.
    """
    small = not keys or fits_broadcast(df.select(*keys).distinct())
    counts = unpivot_dimensions(df, keys).groupBy(*keys, "dimension", "value").agg(
        F.count(F.lit(1)).alias("txn_count")
    )
    totals = (
        counts.groupBy(*keys, "dimension").agg(F.sum("txn_count").alias("_total"))
    )
    return counts.join(broadcast_if(totals, small), [*keys, "dimension"]).select(
        *keys,
        "dimension",
        "value",
        "txn_count",
        (F.col("txn_count") / F.col("_total")).cast("double").alias("share"),
    )
