"""A ledger fit for reports: no re-sent copies, one set of details per account, bad rows set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.geometry import branch_is_valid
from ledgerflow.operators.legs import account_legs
from ledgerflow.operators.parties import resolve_parties, trimmed
from ledgerflow.operators.quality import first_copies
from ledgerflow.session import broadcast_if, cut_lineage, fits_broadcast

COUNTED = ["phone", "account_type", "branch"]
DETAILS = ["name", *COUNTED]
TYPES = ["Debit", "Credit"]


def clean_account(account: Column) -> Column:
    """An account without white space at its ends; null if nothing is left."""
    return F.nullif(trimmed(account), F.lit(""))


def usual_details(ledger: DataFrame) -> DataFrame:
    """(account, phone, account_type, branch): the value that each account shows most often.

    Of equally frequent values the smallest one counts; branches without readable coordinates
    don't. Rows are counted by their whole set of details first, so a hub brings few rows on.
    """
    legs = account_legs(ledger, carry=[], attributes=["account", *COUNTED], counterparty=[])
    sets = (
        legs.withColumn("account", clean_account(F.col("account"))).where("account is not null")
        .withColumn("branch", F.when(branch_is_valid(F.col("branch")), F.col("branch")))
        .groupBy("account", *COUNTED).agg(F.count(F.lit(1)).alias("n"))
    )
    values = F.array(*(F.struct(F.lit(i).alias("kind"), F.col(name).alias("value")) for i, name in enumerate(COUNTED)))
    counts = sets.select("account", "n", F.inline(values)).groupBy("account", "kind", "value").agg(F.sum("n").alias("n"))
    best = F.struct(-F.col("n"), "value")
    return counts.groupBy("account").agg(
        *(F.min(F.when((F.col("kind") == i) & F.col("value").isNotNull(), best)).getField("value").alias(name) for i, name in enumerate(COUNTED))
    )


def missing_parts(ts: Column, amount: Column, sender: Column, receiver: Column) -> Column:
    """What makes a transfer unusable, as text; empty if nothing does."""
    return F.concat_ws(
        ", ", F.when(ts.isNull(), "no time"), F.when(amount.isNull(), "no amount"),
        F.when(sender.isNull() & receiver.isNull(), "no account"),
    )


def clean_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine); with the dropped copies, they hold every row of the ledger.

    Every account shows the same name, phone, type and branch on all its rows, in either role;
    the name is its party's (see ``parties``). Details beside a missing account stay. Unusable
    rows go to quarantine as they came, with the reason.
    """
    details = cut_lineage(resolve_parties(ledger).drop("party_id").join(usual_details(ledger), "account"))
    small = fits_broadcast(details)
    accounts = [clean_account(F.col(f"{role}_account")) for role in ("sender", "receiver")]
    rows = cut_lineage(first_copies(ledger).withColumn("reason", missing_parts(F.col("ts"), F.col("amount"), *accounts)))
    clean = rows.where("reason = ''")
    for role, account in zip(("sender", "receiver"), accounts):
        side = details.select(F.col("account").alias("_account"), *(F.col(name).alias(f"_{name}") for name in DETAILS))
        clean = clean.withColumn(f"{role}_account", account).join(
            broadcast_if(side, small), F.col(f"{role}_account") == F.col("_account"), "left"
        )
        known = F.col("_account").isNotNull()
        clean = clean.withColumns(
            {f"{role}_{name}": F.when(known, F.col(f"_{name}")).otherwise(F.col(f"{role}_{name}")) for name in DETAILS}
        ).drop("_account", *(f"_{name}" for name in DETAILS))
    kind = F.initcap(trimmed(F.col("txn_type")))
    clean = clean.withColumn("txn_type", F.when(kind.isin(TYPES), kind).otherwise(F.col("txn_type")))
    return clean.select(*ledger.columns), rows.where("reason != ''")
