"""How close every account is to the parties of each case: personalised PageRank.

An endless walk starts at one of a case's parties and follows transfers in either direction;
now and then it jumps back to a party. An account's score is its share of the walk's steps.

Divided by an account's number of transfers, the scores solve x = JUMP_BACK-damped average of
the neighbours' x, plus a term at the parties. Transfers count alike in both directions, so
Chebyshev's iteration applies, which needs a third of the rounds of plain repetition. The
averages can't enlarge an error, so what a round still changes bounds how far it is off.

Solutions add up. Cases often pick the same parties, so parties that the same cases picked
share one walk, and each case sums the walks of its parties.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.indexing import dense_positions
from ledgerflow.operators.legs import account_legs
from ledgerflow.operators.selection import KINDS, pick_sets
from ledgerflow.session import broadcast_if_small, bucketed, cut_lineage, dealt

FOLLOW = 0.85
# Largest error of a score, as a share of it. Scores too small for double precision may be further off.
PRECISION = 0.002
SMALLEST = 1e-14
WALKS_A_ROW = 20


def case_parties(ledger: DataFrame, picks: DataFrame) -> DataFrame:
    """(case_id, account): accounts that occur with a picked name, phone or account number."""
    legs = account_legs(ledger, (), KINDS, ()).where(F.col("account").isNotNull())
    named = F.inline(F.array(*(F.struct(F.lit(k).alias("k"), F.col(kind).alias("value")) for k, kind in enumerate(KINDS))))
    return legs.select("account", named).join(broadcast_if_small(pick_sets(picks)), ["k", "value"]).select("case_id", "account").distinct()


def _settled(starts: DataFrame, shares: DataFrame, walks: int) -> DataFrame:
    """(walk, account, now): the solution for every walk of starts (walk, account, start).

    shares (account, other, share), dealt by other, holds each neighbour's part in an account's
    damped average. Walks are numbered from 0. Up to WALKS_A_ROW of them share a row of columns, so
    that a round passes every link once for all of them; a walk is 0 where it has not been.
    """
    blocks = -(-walks // WALKS_A_ROW)
    slots = range(-(-walks // max(blocks, 1)))
    zero = F.lit(0.0)
    state = cut_lineage(
        starts.groupBy((F.col("walk") % blocks).alias("block"), "account")
        .agg(*(F.sum(F.when(F.floor(F.col("walk") / blocks) == i, F.col("start")).otherwise(zero)).alias(f"start_{i}") for i in slots))
        .select("*", *(F.col(f"start_{i}").alias(f"now_{i}") for i in slots), *(zero.alias(f"before_{i}") for i in slots))
    )
    weight = 1 / (1 - FOLLOW**2 / 2)
    while True:
        given = state.select("block", F.col("account").alias("other"), *(f"now_{i}" for i in slots))
        flows = shares.join(given.hint("shuffle_hash"), "other").groupBy("block", "account").agg(
            *(F.sum(F.col("share") * F.col(f"now_{i}")).alias(f"flow_{i}") for i in slots)
        )
        filled = [F.coalesce(f"{name}_{i}", zero).alias(f"{name}_{i}") for name in ("start", "now", "before", "flow") for i in slots]
        reached = cut_lineage(state.join(flows, ["block", "account"], "full").select("block", "account", *filled))
        still_open = []
        for i in slots:
            now, target = F.col(f"now_{i}"), F.col(f"flow_{i}") + F.col(f"start_{i}")
            been = (now != 0) | (F.col(f"before_{i}") != 0)
            allowed = F.greatest((1 - FOLLOW) * PRECISION * F.min(F.when(been, now)), SMALLEST * F.max(now))
            still_open.append((F.max(F.abs(target - now)) > allowed) | F.bool_or(~been & (target != 0)))
        if reached.groupBy("block").agg(reduce(or_, (F.coalesce(x, F.lit(False)) for x in still_open)).alias("open")).where("open").isEmpty():
            each = F.inline(F.array(*(F.struct((F.col("block") + i * blocks).alias("walk"), F.col(f"now_{i}").alias("now")) for i in slots)))
            return reached.select("account", each).where("now != 0")
        state = reached.select(
            "block", "account", *(f"start_{i}" for i in slots), *(F.col(f"now_{i}").alias(f"before_{i}") for i in slots),
            *((weight * (F.col(f"flow_{i}") + F.col(f"start_{i}") - F.col(f"before_{i}")) + F.col(f"before_{i}")).alias(f"now_{i}") for i in slots),
        )
        weight = 1 / (1 - FOLLOW**2 * weight / 4)


def case_risk_rank(ledger: DataFrame, picks: DataFrame) -> DataFrame:
    """(case_id, account, score) for all accounts that transfers link with a case's parties.

    A case's scores sum to 1. Transfers to oneself or without an account on either side don't
    count. A party without any other transfers is where the walk always jumps.
    """
    moves = ledger.where("sender_account != receiver_account").groupBy("sender_account", "receiver_account").agg(F.count(F.lit(1)).alias("n"))
    ends = [F.struct(F.col(f"{a}_account").alias("account"), F.col(f"{b}_account").alias("other")) for a, b in (("sender", "receiver"), ("receiver", "sender"))]
    links = cut_lineage(moves.select("n", F.inline(F.array(*ends))).groupBy("account", "other").agg(F.sum("n").alias("n")))
    degrees = cut_lineage(links.groupBy("account").agg(F.sum("n").alias("degree")))
    shares = links.join(degrees, "account").select("account", "other", (FOLLOW * F.col("n") / F.col("degree")).alias("share"))
    shares = bucketed(dealt(shares, "other"), "other")

    parties = case_parties(ledger, picks).groupBy("account").agg(F.sort_array(F.collect_list("case_id")).alias("cases"))
    parties = cut_lineage(parties.join(degrees, "account", "left"))
    linked = parties.where("degree is not null")
    if linked.select("cases").distinct().count() > linked.select(F.explode("cases")).distinct().count():
        # Hardly any parties are picked together: one walk a case is less work.
        linked = linked.select("account", "degree", F.explode("cases").alias("case_id")).withColumn("cases", F.array("case_id"))
    walks = cut_lineage(dense_positions(linked.select("cases").distinct(), [], "cases", "walk"))
    starts = linked.join(walks, "cases").select("walk", "account", (1 / F.col("degree")).alias("start"))

    visits = (
        _settled(starts, shares, walks.count()).join(degrees, "account").join(walks, "walk")
        .select(F.explode("cases").alias("case_id"), "account", F.greatest(F.col("now") * F.col("degree"), F.lit(0.0)).alias("visits"))
        .unionByName(parties.where("degree is null").select(F.explode("cases").alias("case_id"), "account", F.lit(1.0).alias("visits")))
        .groupBy("case_id", "account").agg(F.sum("visits").alias("visits"))
    )
    visits = cut_lineage(visits)
    totals = visits.groupBy("case_id").agg(F.sum("visits").alias("total"))
    return visits.join(totals, "case_id").select("case_id", "account", (F.col("visits") / F.col("total")).alias("score"))
