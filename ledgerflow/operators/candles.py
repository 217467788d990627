"""Daily open, high, low and close balances per account, name and transaction type.

Each transfer feeds a sender candle and a receiver candle. The sender's balance before
the transfer opens, its balance minus the amount closes; the receiver's balance plus
the amount closes. First and last follow a caller-given order (the selection order by
default, or time), skipping nulls. Balances are aggregated as 64-bit cents so the
aggregate stays a hash aggregate with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import from_cents, to_cents
from ledgerflow.operators.legs import SENDER, account_legs

CANDLE_KEYS = ["side", "day", "account", "name", "txn_type"]
CANDLE_VALUES = ["open", "high", "low", "close"]


def candle_inputs(df: DataFrame, carry: list[str]) -> DataFrame:
    """Legs with day, balance before (open side) and after the transfer, in cents."""
    legs = account_legs(
        df,
        carry=[*carry, "ts", "amount", "txn_type"],
        attributes=("account", "name", "balance"),
        counterparty=(),
    )
    sender = F.col("side") == SENDER
    after = F.when(sender, F.col("balance") - F.col("amount")).otherwise(
        F.col("balance") + F.col("amount")
    )
    before_c = to_cents(F.col("balance"))
    after_c = to_cents(after)
    return legs.select(
        *carry,
        "side",
        F.col("ts").cast("date").alias("day"),
        "account",
        "name",
        "txn_type",
        "ts",
        before_c.alias("_before"),
        after_c.alias("_after"),
        F.when(sender, before_c).otherwise(after_c).alias("_high"),
        F.when(sender, after_c).otherwise(before_c).alias("_low"),
    ).where(
        F.col("day").isNotNull()
        & F.col("account").isNotNull()
        & F.col("name").isNotNull()
        & F.col("txn_type").isNotNull()
    )


def candle_aggregates(order: Column) -> list[Column]:
    """open/high/low/close over candle_inputs rows, first and last by order."""
    return [
        F.min_by("_before", F.when(F.col("_before").isNotNull(), order)).alias("_open"),
        F.max("_high").alias("_hi"),
        F.min("_low").alias("_lo"),
        F.max_by("_after", F.when(F.col("_after").isNotNull(), order)).alias("_close"),
    ]


def finish_candles(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        from_cents(F.col("_open")).alias("open"),
        from_cents(F.col("_hi")).alias("high"),
        from_cents(F.col("_lo")).alias("low"),
        from_cents(F.col("_close")).alias("close"),
    )


def candles(df: DataFrame, group: list[str], order: Column, carry: list[str]) -> DataFrame:
    keys = [*group, *CANDLE_KEYS]
    agg = candle_inputs(df, carry).groupBy(*keys).agg(*candle_aggregates(order))
    return finish_candles(agg, keys)


def case_candles(sel: DataFrame, by_time: bool = False) -> DataFrame:
    """Sender (side 0) and receiver (side 1) candles of every case, stacked, not merged."""
    order = F.struct("ts", "sel_ord") if by_time else F.col("sel_ord")
    return candles(sel, ["case_id"], order, carry=["case_id", "sel_ord"])


def ledger_candles(ledger: DataFrame) -> DataFrame:
    """Candles of the whole ledger, both sides, first and last in time order."""
    return candles(ledger, [], F.struct("ts", "row_ord"), carry=["row_ord"])


def case_senders(sel: DataFrame) -> DataFrame:
    return (
        sel.where(F.col("sender_account").isNotNull())
        .select("case_id", F.col("sender_account").alias("account"))
        .distinct()
    )


def timeline_accounts(sel: DataFrame, all_candles: DataFrame) -> DataFrame:
    """Candles of accounts that send in the case's selection, from both sides."""
    return all_candles.join(case_senders(sel), ["case_id", "account"], "left_semi").select(
        *all_candles.columns
    )


def timeline_titles(sel: DataFrame, charted: DataFrame) -> DataFrame:
    """Per sending account: the name of its first candle (side, day, name, type order)."""
    first = charted.groupBy("case_id", "account").agg(
        F.min_by("name", F.struct("side", "day", "name", "txn_type")).alias("title")
    )
    return case_senders(sel).join(first, ["case_id", "account"], "left")


# Chart series named by the transaction type, not by the party's role.
SERIES = [("Credit", "Sent Transactions"), ("Debit", "Received Transactions")]


def timeline_series(charted: DataFrame) -> DataFrame:
    series = F.lit(None).cast("string")
    for value, label in reversed(SERIES):
        series = F.when(F.col("txn_type") == value, F.lit(label)).otherwise(series)
    return charted.where(F.col("txn_type").isin([v for v, _ in SERIES])).select(
        "case_id", "side", "day", "account", "name", "txn_type", series.alias("series"), *CANDLE_VALUES
    )
