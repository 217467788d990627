"""Party selection: which ledger rows each investigation case picks.

A case holds picks of parties by name, phone or account number. For every pick kind
with at least one value, each ledger row whose sender or receiver value of that kind is
picked joins the case's selection once. The kinds are stacked in a fixed order, so a
row matched by two kinds appears twice; ``sel_ord`` orders this bag the way the
dashboard stacks it: kind index times 2**60 plus the row position.

Matching never shuffles the ledger: the picks become one small lookup table from
value to the sorted case ids that picked it per kind, broadcast after its size is
checked, and each ledger row probes it once per kind and role.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schema import LEDGER_COLUMNS
from ledgerflow.session import broadcast_if, cut_lineage, fits_broadcast

# Pick kinds in stacking order; the index is the kind's place in sel_ord.
KINDS = ["name", "phone", "account"]
KIND_SHIFT = 1 << 60


def _no_cases() -> Column:
    return F.array().cast("array<bigint>")


def pick_sets(picks: DataFrame) -> DataFrame:
    """Distinct non-null picks as (case_id, k, value), k being the kind's index."""
    kind_index = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")) - 1
    return (
        picks.where(F.col("value").isNotNull() & F.col("kind").isin(KINDS))
        .select("case_id", kind_index.cast("int").alias("k"), "value")
        .distinct()
    )


def active_cases(picks: DataFrame) -> DataFrame:
    """Cases with at least one non-null pick of a known kind."""
    return pick_sets(picks).select("case_id").distinct()


def case_lookup(picks: DataFrame) -> DataFrame:
    """One row per picked value: for each kind, the sorted ids of cases picking it.

    A single table serves all six probes (three kinds, two roles); it is materialised
    once, so each probe's broadcast is a read of a small stored table.
    """
    sets = pick_sets(picks)
    return sets.groupBy("value").agg(
        *[
            F.sort_array(F.collect_set(F.when(F.col("k") == k, F.col("case_id")))).alias(f"_cases_{k}")
            for k in range(len(KINDS))
        ]
    )


def _match_columns(
    ledger: DataFrame, picks: DataFrame, kinds: Sequence[str], roles: Sequence[str] = ("sender", "receiver")
) -> DataFrame:
    """The ledger with, per kind and role, the array of cases whose picks match the row."""
    lookup = cut_lineage(case_lookup(picks))
    lookup = broadcast_if(lookup, fits_broadcast(lookup))
    out = ledger
    for kind in kinds:
        k = KINDS.index(kind)
        for role in roles:
            key = f"_v_{role}_{k}"
            side = lookup.select(F.col("value").alias(key), F.col(f"_cases_{k}").alias(f"_c_{role}_{k}"))
            out = out.join(side, out[f"{role}_{kind}"] == side[key], "left").drop(key)
    return out


def _cases_of_kind(k: int) -> Column:
    return F.array_union(
        F.coalesce(F.col(f"_c_sender_{k}"), _no_cases()),
        F.coalesce(F.col(f"_c_receiver_{k}"), _no_cases()),
    )


def _any_match(kinds: Sequence[str]) -> Column:
    cond = F.lit(False)
    for kind in kinds:
        k = KINDS.index(kind)
        for role in ("sender", "receiver"):
            cond = cond | (F.size(F.coalesce(F.col(f"_c_{role}_{k}"), _no_cases())) > 0)
    return cond


def select_transactions(
    ledger: DataFrame,
    picks: DataFrame,
    kinds: Sequence[str] = KINDS,
    columns: Sequence[str] = LEDGER_COLUMNS,
) -> DataFrame:
    """The bag of selected rows: one row per case, matching kind and ledger row.

    Output: the requested ledger columns plus case_id, k (kind index), match_kind and
    sel_ord. A row matching a kind in both roles appears once for that kind.
    """
    cols = list(dict.fromkeys(["row_ord", *columns]))
    matched = _match_columns(ledger, picks, kinds).where(_any_match(kinds))
    per_kind = F.array(
        *[
            F.struct(F.lit(KINDS.index(kind)).alias("k"), _cases_of_kind(KINDS.index(kind)).alias("cases"))
            for kind in kinds
        ]
    )
    return (
        matched.select(*cols, F.inline(per_kind))
        .select(*cols, "k", F.explode("cases").alias("case_id"))
        .withColumn("match_kind", F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("k") + 1))
        .withColumn("sel_ord", F.col("k").cast("bigint") * F.lit(KIND_SHIFT) + F.col("row_ord"))
    )


def select_transactions_distinct(
    ledger: DataFrame,
    picks: DataFrame,
    kinds: Sequence[str] = KINDS,
    columns: Sequence[str] = LEDGER_COLUMNS,
) -> DataFrame:
    """The set of selected rows: one row per case and ledger row matching any kind.

    sel_ord equals row_ord, so order-dependent operators see ledger order.
    """
    cols = list(dict.fromkeys(["row_ord", *columns]))
    matched = _match_columns(ledger, picks, kinds).where(_any_match(kinds))
    all_cases = F.array_distinct(F.flatten(F.array(*[_cases_of_kind(KINDS.index(k)) for k in kinds])))
    return matched.select(*cols, F.explode(all_cases).alias("case_id")).withColumn(
        "sel_ord", F.col("row_ord")
    )


def sending_cases(ledger: DataFrame, picks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ledger's columns with ``cases``: the cases that picked the row's sender, in any way."""
    matched = _match_columns(ledger, picks, KINDS, ["sender"])
    found = [F.coalesce(F.col(f"_c_sender_{k}"), _no_cases()) for k in range(len(KINDS))]
    return matched.select(*columns, F.array_distinct(F.flatten(F.array(*found))).alias("cases"))


def filter_by_kind(ledger: DataFrame, picks: DataFrame, kind: str) -> DataFrame:
    """(case_id, row_ord) of rows whose sender or receiver value of one kind is picked."""
    return select_transactions(ledger, picks, kinds=[kind], columns=["row_ord"]).select(
        "case_id", "row_ord"
    )


def involved_accounts(sel: DataFrame) -> DataFrame:
    """Distinct accounts on either side of each case's selected rows; null kept once."""
    return sel.select(
        "case_id", F.explode(F.array("sender_account", "receiver_account")).alias("account")
    ).distinct()


def case_overlap(sel: DataFrame) -> DataFrame:
    """Pairs of cases that share selected rows or accounts, with how many of each.

    Items (rows, accounts) are first counted by the set of cases that they belong to, so a
    pair of cases is formed once for each such set, not once for each shared item.
    """

    def shared(items: DataFrame, item: str, name: str) -> DataFrame:
        sets = items.groupBy(item).agg(F.sort_array(F.collect_set("case_id")).alias("cases"))
        sets = sets.where(F.size("cases") > 1).groupBy("cases").agg(F.count(F.lit(1)).alias("n"))
        later = F.explode(F.filter("cases", lambda case: case > F.col("case_a")))
        pairs = sets.select("n", "cases", F.explode("cases").alias("case_a")).select("n", "case_a", later.alias("case_b"))
        return pairs.groupBy("case_a", "case_b").agg(F.sum("n").alias(name))

    accounts = involved_accounts(sel).where(F.col("account").isNotNull())
    return (
        shared(sel, "row_ord", "shared_transfers")
        .join(shared(accounts, "account", "shared_accounts"), ["case_a", "case_b"], "full")
        .na.fill(0, ["shared_transfers", "shared_accounts"])
    )


def unmatched_picks(ledger: DataFrame, picks: DataFrame) -> DataFrame:
    """Picks that can select nothing: null values, or values absent from their columns.

    Only picked values are looked for in the ledger, through a broadcast probe, so the
    ledger's own distinct values are never gathered.
    """
    wanted = pick_sets(picks).select("k", "value").distinct()
    small = fits_broadcast(wanted)
    probes = ledger.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("k"), F.col(f"{role}_{kind}").alias("value"))
                    for k, kind in enumerate(KINDS)
                    for role in ("sender", "receiver")
                ]
            )
        )
    )
    found = probes.join(broadcast_if(wanted, small), ["k", "value"]).distinct()
    kind_index = (F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")) - 1).cast("int")
    tagged = picks.select("pick_id", "case_id", "kind", "value", kind_index.alias("k"))
    nulls = tagged.where(F.col("value").isNull()).withColumn("reason", F.lit("null_value"))
    misses = (
        tagged.where(F.col("value").isNotNull())
        .join(broadcast_if(found, small), ["k", "value"], "left_anti")
        .withColumn("reason", F.lit("no_match"))
    )
    return nulls.unionByName(misses).select("pick_id", "case_id", "kind", "value", "reason")
