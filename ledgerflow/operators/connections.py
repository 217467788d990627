"""Shortest chains of transfers between the parties of a case.

Each transfer of a chain is later than the one before. For every party, the search keeps when its
money can first be at each account. With every hop, only accounts that it reaches for the first
time or earlier than before are followed on. The number of transfers between two accounts never
matters: of those that follow an arrival, the first one decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.selection import KINDS, pick_sets
from ledgerflow.session import broadcast_if_small, bucketed, cut_lineage, dealt


def case_parties(ledger: DataFrame, picks: DataFrame) -> DataFrame:
    """Distinct (case_id, account): accounts that a transfer shows with a picked name, phone or number."""
    values = [
        F.struct(F.lit(k).alias("k"), F.col(f"{role}_{kind}").alias("value"), F.col(f"{role}_account").alias("account"))
        for k, kind in enumerate(KINDS) for role in ("sender", "receiver")
    ]
    shown = ledger.select(F.inline(F.array(*values))).where("account is not null")
    return shown.join(broadcast_if_small(cut_lineage(pick_sets(picks))), ["k", "value"]).select("case_id", "account").distinct()


STATE = ("source", "account")


def _chains(rounds: list[DataFrame], starts: DataFrame, ends: DataFrame) -> DataFrame:
    """(from_account, to_account, hops, path), put together backwards from the accounts reached with each hop."""
    chains = None
    for hop in range(len(rounds), 0, -1):
        reached = rounds[hop - 1].where(F.col("hop") == hop)
        linked = reached.where(F.col("first_hop") == hop).select(F.col("source").alias("from_account"), F.col("account").alias("to_account"))
        linked = linked.join(starts, "from_account").join(ends, ["case_id", "to_account"]).select("from_account", "to_account").distinct()
        found = linked.select("*", F.lit(hop).alias("hops"), F.array().cast("array<bigint>").alias("path"), F.col("to_account").alias("account"))
        chains = found if chains is None else found.unionByName(chains)
        step = reached.select(F.col("source").alias("from_account"), "account", "row_ord", "via")
        chains = cut_lineage(chains.join(step, ["from_account", "account"]).select(
            "from_account", "to_account", "hops", F.concat(F.array("row_ord"), "path").alias("path"), F.col("via").alias("account")
        ))
    return chains.drop("account")


def case_connections(ledger: DataFrame, picks: DataFrame) -> DataFrame:
    """(case_id, from_account, to_account, hops, path) for parties of a case linked by a chain.

    hops: transfers in the shortest chain; path: the row_ord of each of them. Chains may pass
    through any accounts. Transfers without a time or an account, or of no positive amount, don't
    count. The search ends when all pairs are linked or no account is reached earlier.

    Transfers stay dealt by sender, and what is known of each account by party and account. A hop
    moves only accounts reached earlier than before, each with the last transfer to it.
    """
    parties = cut_lineage(case_parties(ledger, picks))
    sizes = parties.groupBy("case_id").count()
    open_pairs = sizes.agg(F.coalesce(F.sum(F.col("count") * (F.col("count") - 1)), F.lit(0))).first()[0]
    moves = ledger.where("ts is not null and amount > 0 and sender_account != receiver_account").select(
        "row_ord", "ts", F.col("sender_account").alias("account"), F.col("receiver_account").alias("next")
    )
    moves = bucketed(dealt(moves, "account"), "account")
    starts, ends = (parties.select("case_id", F.col("account").alias(name)) for name in ("from_account", "to_account"))

    # Money is at its source before any transfer.
    known = parties.select(F.col("account").alias("source"), "account").distinct().selectExpr(
        *STATE, "cast(null as timestamp_ntz) as since", "cast(null as bigint) as row_ord", "cast(null as string) as via", "0 as hop", "0 as first_hop"
    )
    known, rounds = bucketed(dealt(known, *STATE), *STATE), []
    while True:
        latest, hop = known.where(F.col("hop") == len(rounds)).select(*STATE, "since"), len(rounds) + 1
        arrivals = (
            moves.join(latest.hint("merge"), "account").where("(since is null or ts > since) and next != source")
            .select("source", F.col("next").alias("account"), F.struct("ts", "row_ord", F.col("account").alias("via")).alias("move"))
            .groupBy(*STATE).agg(F.min("move").alias("move"))
        )
        earlier = F.col("move").isNotNull() & (F.col("hop").isNull() | (F.col("move.ts") < F.col("since")))
        changed = {"since": F.col("move.ts"), "row_ord": F.col("move.row_ord"), "via": F.col("move.via"), "hop": F.lit(hop)}
        known = bucketed(known.join(arrivals.hint("merge"), [*STATE], "full").select(
            *STATE, *(F.when(earlier, new).otherwise(F.col(name)).alias(name) for name, new in changed.items()),
            F.coalesce("first_hop", F.lit(hop)).alias("first_hop"),
        ), *STATE)
        rounds.append(known)
        linked = known.where(F.col("first_hop") == hop).select(F.col("source").alias("from_account"), F.col("account").alias("to_account"))
        open_pairs -= linked.join(starts, "from_account").join(ends, ["case_id", "to_account"]).count()
        if not open_pairs or known.where(F.col("hop") == hop).isEmpty():
            found = _chains(rounds, starts, ends).join(starts, "from_account").join(ends, ["case_id", "to_account"])
            return found.select("case_id", "from_account", "to_account", "hops", "path")
