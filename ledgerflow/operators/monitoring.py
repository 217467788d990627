"""Account monitoring over the whole ledger: bursts, concentrated spending, money passed on, and all of it by account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_DAYS = 30
BURST_FACTOR = 3
BURST_TRANSFERS = 3
TOP_ACCOUNTS = 5


def velocity_alerts(ledger: DataFrame) -> DataFrame:
    """Each account's transfers and amount per day against its own trailing daily mean.

    The baseline is the 30 days before the day, as far back as the account's first day. Rows
    are summed by day first, so a busy account brings one row per day to the window.
    """
    sides = F.array_distinct(F.array("sender_account", "receiver_account"))
    daily = (
        ledger.where(F.col("ts").isNotNull())
        .select(F.explode(sides).alias("account"), F.to_date("ts").alias("day"), "amount")
        .where(F.col("account").isNotNull())
        .groupBy("account", "day")
        .agg(F.count(F.lit(1)).alias("transfers"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
        .withColumn("number", F.unix_date("day"))
    )
    account = Window.partitionBy("account").orderBy("number")
    before = account.rangeBetween(-BASELINE_DAYS, -1)
    days = F.least(F.lit(BASELINE_DAYS), F.col("number") - F.min("number").over(account))
    means = daily.select(
        "account", "day", "transfers", "amount",
        F.when(days > 0, days).alias("days"),
        F.coalesce(F.sum("transfers").over(before), F.lit(0)).alias("past_transfers"),
        F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("past_amount"),
    )
    # Compared as products, so that no rounding of a mean decides.
    above = (F.col("transfers") * F.col("days") > BURST_FACTOR * F.col("past_transfers")) | (
        F.col("amount") * F.col("days") > BURST_FACTOR * F.col("past_amount")
    )
    return means.select(
        "account", "day", "transfers", "amount",
        (F.col("past_transfers") / F.col("days")).alias("mean_transfers"),
        (F.col("past_amount").cast("double") / F.col("days")).alias("mean_amount"),
        F.coalesce((F.col("transfers") >= BURST_TRANSFERS) & above, F.lit(False)).alias("burst"),
    )


def counterparty_concentration(ledger: DataFrame) -> DataFrame:
    """Per sending account, the share of its sent amount that its top counterparties got.

    Amounts are summed by pair first; a hub's counterparties are then cut to the top ones in
    many parts before the parts meet.
    """
    sent = (
        ledger.where("amount > 0 and sender_account is not null")
        .groupBy(F.col("sender_account").alias("account"), F.col("receiver_account").alias("other"))
        .agg(F.sum("amount").cast("decimal(28,2)").alias("sum"))
        .withColumn("part", F.pmod(F.xxhash64("other"), F.lit(64)))
    )

    def ranked(*keys: str):
        return F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("sum"), "other"))

    named = sent.where(F.col("other").isNotNull())
    top = named.withColumn("rank", ranked("account", "part")).where(F.col("rank") <= TOP_ACCOUNTS)
    top = top.withColumn("rank", ranked("account")).where(F.col("rank") <= TOP_ACCOUNTS)
    tops = top.groupBy("account").agg(
        F.sort_array(F.collect_list(F.struct("rank", "other"))).alias("top"),
        F.sum("sum").alias("top5"), F.max("sum").alias("top1"),
    )
    totals = sent.groupBy("account").agg(
        F.sum("sum").cast("decimal(28,2)").alias("total_sent"), F.count("other").alias("counterparties")
    )
    total = F.col("total_sent").cast("double")
    return totals.join(tops, "account", "left").select(
        "account", "total_sent", "counterparties",
        F.coalesce(F.col("top.other"), F.array().cast("array<string>")).alias("top_accounts"),
        F.coalesce(F.col("top1").cast("double") / total, F.lit(0.0)).alias("top1_share"),
        F.coalesce(F.col("top5").cast("double") / total, F.lit(0.0)).alias("top5_share"),
    )


def pass_through_accounts(ledger: DataFrame) -> DataFrame:
    """Per receiving account, how much of what it received left it again on the same day.

    Amounts are summed by account and day first. Transfers to oneself, without a time or of no
    positive amount don't count.
    """
    others = F.coalesce(F.col("sender_account") != F.col("receiver_account"), F.lit(True))
    nothing = F.lit(0).cast("decimal(18,2)")
    legs = F.array(
        F.struct(F.col("sender_account").alias("account"), F.col("amount").alias("sent"), nothing.alias("received")),
        F.struct(F.col("receiver_account").alias("account"), nothing.alias("sent"), F.col("amount").alias("received")),
    )
    daily = (
        ledger.where(others & F.col("ts").isNotNull() & (F.col("amount") > 0))
        .select(F.to_date("ts").alias("day"), F.inline(legs))
        .where("account is not null")
        .groupBy("account", "day")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    )
    totals = daily.groupBy("account").agg(
        F.sum("received").cast("decimal(28,2)").alias("total_received"),
        F.sum(F.least("sent", "received")).cast("decimal(28,2)").alias("passed_on"),
    )
    share = F.col("passed_on").cast("double") / F.col("total_received").cast("double")
    return totals.where("total_received > 0").withColumn("share", share)


def risk_report(ledger: DataFrame, bursts: DataFrame, shares: DataFrame, passed_on: DataFrame, trips: DataFrame) -> DataFrame:
    """(account, burst_days, top1_share, passed_on_share, round_trips) for every account of the ledger.

    The other inputs are the results of velocity_alerts, counterparty_concentration,
    pass_through_accounts and round_trips. Where an account has no row in one, its count is 0 or
    its share null. All figures meet in one grouping by account, which sums a hub's in parts.
    """
    figures = {"burst_days": "bigint", "top1_share": "double", "passed_on_share": "double", "round_trips": "bigint"}

    def part(rows: DataFrame, **given) -> DataFrame:
        return rows.select("account", *(given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in figures.items()))

    accounts = ledger.select(F.explode(F.array("sender_account", "receiver_account")).alias("account")).where("account is not null")
    in_trips = trips.select(F.explode(F.array("account_a", "account_b", "account_c")).alias("account"))
    parts = (
        part(accounts)
        .unionByName(part(bursts.where("burst"), burst_days=F.lit(1)))
        .unionByName(part(shares, top1_share=F.col("top1_share")))
        .unionByName(part(passed_on, passed_on_share=F.col("share")))
        .unionByName(part(in_trips, round_trips=F.lit(1)))
    )
    return parts.groupBy("account").agg(
        F.coalesce(F.sum("burst_days"), F.lit(0)).alias("burst_days"), F.max("top1_share").alias("top1_share"),
        F.max("passed_on_share").alias("passed_on_share"), F.coalesce(F.sum("round_trips"), F.lit(0)).alias("round_trips"),
    )
