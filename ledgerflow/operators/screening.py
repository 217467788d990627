"""Ledger names that closely resemble picked ones, at most two edits away.

Picked names are cut into three pieces. Two edits leave at least one piece whole, moved by at
most two places, so names are joined on pieces, and only pairs with a common piece are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.parties import folded_name
from ledgerflow.session import broadcast_if_small, cut_lineage, ship_package_code

EDITS = 2
PIECES = EDITS + 1


def composed_name(name: str) -> str:
    """A name's form for counting edits: folded case, one code point for a letter and its marks."""
    return unicodedata.normalize("NFC", folded_name(name))


def _composed(names: pd.Series) -> pd.Series:
    return names.map(composed_name, na_action="ignore")


def _steps(least: int, most: int) -> Column:
    return F.explode(F.array(*map(F.lit, range(least, most + 1))))


def _with_bounds(names: DataFrame) -> DataFrame:
    """One row for each piece of a name of ``size`` code points, with its start and length."""
    start = F.floor(F.col("piece") * F.col("size") / PIECES).cast("int")
    end = F.floor((F.col("piece") + 1) * F.col("size") / PIECES).cast("int")
    return names.withColumn("piece", _steps(0, PIECES - 1)).withColumns({"start": start, "length": end - start})


def similar_names(ledger: DataFrame, picks: DataFrame) -> DataFrame:
    """(case_id, picked, name, distance, transfers) of ledger names like a case's picked names.

    distance counts the code points to insert, delete or replace, in names without outer white
    space, letter case and differences of Unicode form. transfers: rows with exactly that name.
    Exactly equal names are left out, as they are selected anyway; so are blank ones.
    """
    ship_package_code()
    form = F.pandas_udf(_composed, "string")
    both = F.array_distinct(F.array("sender_name", "receiver_name"))
    names = ledger.select(F.explode(both).alias("name")).where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("transfers"))
    names = cut_lineage(names.withColumn("form", form("name"))).where("form != ''")
    picked = picks.where("kind = 'name' and value is not null").select("case_id", F.col("value").alias("picked")).distinct()
    picked = cut_lineage(picked.withColumn("picked_form", form("picked"))).where("picked_form != ''")

    wanted = _with_bounds(picked.select("picked_form").distinct().withColumn("size", F.length("picked_form"))).select(
        "picked_form", "size", "piece", F.substring("picked_form", F.col("start") + 1, F.col("length")).alias("text")
    )
    # A name matches pieces of picked names up to two code points shorter or longer, each moved a little.
    sized = names.select("form", _steps(-EDITS, EDITS).alias("longer")).distinct().withColumn("size", F.length("form") + F.col("longer"))
    shapes = _with_bounds(sized.where("size > 0")).withColumn("moved", _steps(-EDITS, EDITS)).withColumn("start", F.col("start") + F.col("moved"))
    shapes = shapes.where("start >= 0 and start + length <= length(form)")
    shapes = shapes.select("form", "size", "piece", F.substring("form", F.col("start") + 1, F.col("length")).alias("text"))
    pairs = (
        shapes.join(broadcast_if_small(cut_lineage(wanted)), ["size", "piece", "text"]).select("form", "picked_form").distinct()
        .withColumn("distance", F.levenshtein("form", "picked_form", EDITS)).where("distance >= 0")
    )
    return (
        names.join(broadcast_if_small(cut_lineage(pairs)), "form").join(broadcast_if_small(picked), "picked_form")
        .where("name != picked").select("case_id", "picked", "name", "distance", "transfers")
    )
