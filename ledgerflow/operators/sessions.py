"""Bursts of activity: an account's transfers with at most a day between one and the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.history import hour_number

GAP_HOURS = 24


def _totals() -> list[Column]:
    """Transfers and amount of a group of rows or of parts of a session."""
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")
    return [F.sum("transfers").alias("transfers"), amount.alias("amount")]


def hourly_activity(ledger: DataFrame) -> DataFrame:
    """(account, started, ended, transfers, amount) of each hour of each account.

    Transfers of one hour always share a session, so a busy account brings one row an hour
    to what follows. A transfer to oneself counts once, one without a time not at all.
    """
    accounts = F.explode(F.array_distinct(F.array("sender_account", "receiver_account"))).alias("account")
    rows = ledger.where("ts is not null").select(accounts, "ts", "amount", F.lit(1).alias("transfers"))
    hours = rows.where("account is not null").groupBy("account", hour_number().alias("hour"))
    return hours.agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), *_totals()).drop("hour")


def changed_sessions(sessions: DataFrame, arrived: DataFrame) -> DataFrame:
    """What arrived activity changes in a table of sessions, both with hourly_activity's columns.

    Gives each new or changed session. An old one whose start is no longer a session's start,
    because it was joined or extended backwards, comes with 0 transfers.
    """
    touched = sessions.join(arrived.select("account").distinct(), "account", "left_semi")
    parts = touched.withColumn("known", F.lit(True)).unionByName(arrived.withColumn("known", F.lit(False)))
    order = Window.partitionBy("account").orderBy("started", "ended", "known")
    reach = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1)) + F.expr(f"interval {GAP_HOURS} hours")
    opens = F.coalesce((F.col("started") > reach).cast("int"), F.lit(0))
    numbered = parts.withColumn("opens", opens).withColumn("number", F.sum("opens").over(order))
    # Known sessions are more than a day apart, so a joined one holds few of them.
    known = F.collect_set(F.when(F.col("known"), F.col("started"))).alias("known_starts")
    merged = numbered.groupBy("account", "number").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), *_totals(), known, F.bool_and("known").alias("same")
    ).where("not same")
    current = F.struct("started", "ended", "transfers", "amount")
    gone = F.transform(
        F.array_except("known_starts", F.array("started")),
        lambda start: F.struct(
            start.alias("started"), start.alias("ended"), F.lit(0).cast("bigint").alias("transfers"),
            F.lit(0).cast("decimal(28,2)").alias("amount"),
        ),
    )
    return merged.select("account", F.inline(F.concat(F.array(current), gone)))
