"""What an account's earlier transfers say about a later one.

Each job looks back along an account's transfers in time order. A busy account would bring
them all to one task, so its history is cut into hours. Within an hour a window looks back;
across hours it looks at one row an hour, what the account was left with at its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.legs import SENDER, account_legs
from ledgerflow.operators.quality import first_copies
from ledgerflow.session import cut_lineage


def hour_number(ts: str = "ts") -> Column:
    """Hours since 1970 on the clock that the time was read from."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def balance_breaks(ledger: DataFrame) -> DataFrame:
    """Transfers whose stated balance isn't what the account's transfer before left it with.

    Columns: account, row_ord, previous_row_ord, expected, balance. Transfers without a time,
    to oneself, and re-sent copies are left out. Nothing is expected after a transfer without a
    balance or an amount.
    """
    others = F.coalesce(F.col("sender_account") != F.col("receiver_account"), F.lit(True))
    legs = account_legs(
        first_copies(ledger).where(others & F.col("ts").isNotNull()), ("row_ord", "ts", "amount"), ("account", "balance"), ()
    ).where(F.col("account").isNotNull())
    change = F.when(F.col("side") == SENDER, -F.col("amount")).otherwise(F.col("amount"))
    left = F.struct(F.col("row_ord").alias("previous_row_ord"), (F.col("balance") + change).alias("expected"))
    steps = cut_lineage(legs.select("account", hour_number().alias("hour"), "ts", "row_ord", "balance", left.alias("left")))
    hours = steps.groupBy("account", "hour").agg(F.max_by("left", F.struct("ts", "row_ord")).alias("last"))
    carried = hours.select("account", "hour", F.lag("last").over(Window.partitionBy("account").orderBy("hour")).alias("carried"))
    within = F.lag("left").over(Window.partitionBy("account", "hour").orderBy("ts", "row_ord"))
    return (
        steps.withColumn("within", within)
        .join(carried, ["account", "hour"])
        .select("account", "row_ord", F.coalesce("within", "carried").alias("previous"), "balance")
        .select("account", "row_ord", "previous.*", "balance")
        .where("expected != balance")
    )


def party_history(ledger: DataFrame) -> DataFrame:
    """For each side of each transfer, the branch and account type last known for its account.

    Columns: row_ord, side, account, known_branch, known_account_type. Known is what a transfer
    of an earlier time states, whenever it arrived; each of the two may come from another one.
    Without an account or a time nothing is known.
    """
    facts = ("branch", "account_type")
    legs = account_legs(ledger, ("row_ord", "ts"), ("account", *facts), ())
    timed = F.col("ts").isNotNull()
    hours = (
        legs.where(timed & F.col("account").isNotNull())
        .groupBy("account", hour_number().alias("hour"))
        .agg(*(F.max_by(x, F.when(F.col(x).isNotNull(), F.struct("ts", "row_ord", "side"))).alias(x) for x in facts))
    )
    earlier_hours = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("account", "hour", *(F.last(x, True).over(earlier_hours).alias(f"carried_{x}") for x in facts))

    # Rows without a time only need a place that isn't crowded: they neither state nor learn anything.
    hour = F.coalesce(hour_number(), F.pmod("row_ord", F.lit(1024)))
    order = Window.partitionBy("account", "hour").orderBy("ts", "row_ord", "side")
    rows = legs.withColumn("hour", hour)
    for x in facts:
        before = F.last(F.when(timed, F.col(x)), True).over(order.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn(f"before_{x}", before)
    # Of transfers at the same time, none is earlier than another: all know what the first one knows.
    together = Window.partitionBy("account", "hour", "ts").orderBy("row_ord", "side")
    for x in facts:
        rows = rows.withColumn(f"before_{x}", F.first(f"before_{x}").over(together))
    return rows.join(carried, ["account", "hour"], "left").select(
        "row_ord", "side", "account",
        *(F.when(timed & F.col("account").isNotNull(), F.coalesce(f"before_{x}", f"carried_{x}")).alias(f"known_{x}") for x in facts),
    )
