"""Party ids: which accounts belong to the same person, however their name is spelt.

An account shows an identity wherever a transfer gives it both a name and a phone. Names are
compared after Unicode case folding and canonical decomposition, phones by their digits.
Accounts that share an identity, directly or through others, are one party.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.components import components
from ledgerflow.operators.legs import account_legs
from ledgerflow.session import broadcast_if, cut_lineage, fits_broadcast, ship_package_code


def trimmed(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def folded_name(name: str) -> str:
    """A name's form for comparison: equal for all letter cases and canonical Unicode forms."""
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold()).strip()


def _folded(names: pd.Series) -> pd.Series:
    return names.map(folded_name, na_action="ignore")


def resolve_parties(ledger: DataFrame) -> DataFrame:
    """(account, party_id, name) of every account in the ledger, without white space at its ends.

    party_id is the party's smallest account. name is the spelling that occurs most often with
    the party's accounts, the smallest one of equally frequent ones; null if none occurs.
    """
    ship_package_code()
    legs = account_legs(ledger, carry=[], attributes=["account", "name", "phone"], counterparty=[])
    seen = cut_lineage(
        legs.withColumn("account", trimmed(F.col("account"))).where("account != ''")
        .groupBy("account", "name", "phone").agg(F.count(F.lit(1)).alias("n"))
    )
    identities = (
        seen.select("account", F.pandas_udf(_folded, "string")("name").alias("name"), F.regexp_replace("phone", "[^0-9]", "").alias("phone"))
        .where("name != '' and phone != ''").distinct()
    )
    # Linking every account to the smallest one of its identity joins them all.
    smallest = identities.groupBy("name", "phone").agg(F.min("account").alias("name_a"))
    links = identities.join(smallest, ["name", "phone"]).select("name_a", F.col("account").alias("name_b"))
    nodes = seen.select(F.col("account").alias("name")).distinct()
    party_of = cut_lineage(components(nodes, links).select(F.col("name").alias("account"), F.col("component").alias("party_id")))

    spellings = seen.where("name is not null").join(party_of, "account").groupBy("party_id", "name").agg(F.sum("n").alias("n"))
    names = spellings.groupBy("party_id").agg(F.min(F.struct(-F.col("n"), "name")).getField("name").alias("name"))
    return party_of.join(names, "party_id", "left").select("account", "party_id", "name")


def with_parties(ledger: DataFrame, parties: DataFrame) -> DataFrame:
    """The ledger with sender_party and receiver_party; null where a row names no account."""
    small = fits_broadcast(parties)
    for role in ("sender", "receiver"):
        side = parties.select(F.col("account").alias("_account"), F.col("party_id").alias(f"{role}_party"))
        account = trimmed(F.col(f"{role}_account"))
        ledger = ledger.join(broadcast_if(side, small), account == F.col("_account"), "left").drop("_account")
    return ledger
