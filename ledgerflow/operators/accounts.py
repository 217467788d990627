"""Per-account figures over the whole ledger, and the per-case account summary.

A case's summary lists the accounts its selection touches, but every figure comes from
the full ledger, so counterparties get their whole history. The ledger-wide aggregates
are grouped by account with map-side partial aggregation, which keeps a hot account
(a utility receiving a tenth of all transfers) from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.labels import money_text
from ledgerflow.operators.legs import RECEIVER, SENDER, account_legs
from ledgerflow.operators.selection import involved_accounts
from ledgerflow.session import cut_lineage, dealt, fits_broadcast

TOTAL = "decimal(28,2)"


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def ledger_legs(
    ledger: DataFrame,
    attributes: Sequence[str] = ("account", "name", "account_type"),
    counterparty: Sequence[str] = ("branch",),
) -> DataFrame:
    """Non-null-account legs with the columns per-account figures need."""
    return account_legs(
        ledger,
        carry=("row_ord", "amount"),
        attributes=attributes,
        counterparty=counterparty,
    ).where(F.col("account").isNotNull())


def account_totals(legs: DataFrame) -> DataFrame:
    """Sum and count of sent and received transfers per non-null account."""
    sent = F.col("side") == SENDER
    received = F.col("side") == RECEIVER
    return legs.groupBy("account").agg(
        _zero_sum(F.when(sent, F.col("amount"))).alias("total_sent"),
        _zero_sum(F.when(received, F.col("amount"))).alias("total_received"),
        F.count_if(sent).alias("count_sent"),
        F.count_if(received).alias("count_received"),
    )


def branch_totals(legs: DataFrame, side: int) -> DataFrame:
    """Amount per account and counterparty branch, for one side of the account's legs."""
    return (
        legs.where((F.col("side") == side) & F.col("counterparty_branch").isNotNull())
        .groupBy("account", F.col("counterparty_branch").alias("branch"))
        .agg(_zero_sum(F.col("amount")).alias("amount"))
    )


def account_profile_table(legs: DataFrame) -> DataFrame:
    """Name and type per account from its first sender row, else its first receiver row.

    Each role's first row is found by its own min_by, so a sender row always beats an
    earlier receiver row, and a matched row's null name stays null.
    """
    picks = []
    for side, tag in ((SENDER, "s"), (RECEIVER, "r")):
        order = F.when(F.col("side") == side, F.col("_first"))
        picks += [
            F.min(order).alias(f"_{tag}_first"),
            F.min_by("name", order).alias(f"_{tag}_name"),
            F.min_by("account_type", order).alias(f"_{tag}_type"),
        ]
    has_sent = F.col("_s_first").isNotNull()
    # First row per (account, side, name, type) by hash aggregate, then the pick.
    firsts = legs.groupBy("account", "side", "name", "account_type").agg(F.min("row_ord").alias("_first"))
    return firsts.groupBy("account").agg(*picks).select(
        "account",
        F.when(has_sent, F.col("_s_name")).otherwise(F.col("_r_name")).alias("name"),
        F.when(has_sent, F.col("_s_type")).otherwise(F.col("_r_type")).alias("account_type"),
    )


def branch_rollup(legs: DataFrame) -> DataFrame:
    """Legs pre-aggregated per (account, side, counterparty branch), null branch included.

    Every account figure (totals, counts, first row per role and branch maps) can be
    rolled up from these groups, so the ledger is scanned and shuffled once. The pass
    over the legs groups by name and type as well, so its buffers are fixed-width and
    it runs as a hash aggregate; the string picks run on that much smaller result, which
    is dealt by account, so that rolling it up further moves nothing.
    """
    fine = legs.groupBy("account", "side", "counterparty_branch", "name", "account_type").agg(
        F.sum("amount").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.min("row_ord").alias("_first"),
    )
    return fine.repartition("account").groupBy("account", "side", "counterparty_branch").agg(
        F.sum("_sum").cast(TOTAL).alias("_sum"),
        F.sum("_n").alias("_n"),
        F.min("_first").alias("_first"),
        F.min_by("name", "_first").alias("_name"),
        F.min_by("account_type", "_first").alias("_type"),
    )


def summary_from_legs(legs: DataFrame, with_text: bool = False) -> DataFrame:
    """Profile, totals, counts and branch maps for every account present in legs.

    with_text adds sent_text and received_text, the maps as display text, rendered in
    the same aggregation from sorted entries (no per-entry lambda).
    """
    figures = []
    for side, tag in ((SENDER, "sent"), (RECEIVER, "received")):
        on_side = F.col("side") == side
        first = F.when(on_side, F.col("_first"))
        entry = F.when(
            on_side & F.col("counterparty_branch").isNotNull(),
            F.struct(
                F.col("counterparty_branch").alias("branch"),
                F.coalesce(F.col("_sum"), F.lit(0)).cast(TOTAL).alias("amount"),
            ),
        )
        if with_text:
            text = F.when(
                on_side & F.col("counterparty_branch").isNotNull(),
                F.struct(
                    F.col("counterparty_branch").alias("branch"),
                    F.concat(
                        F.lit("'"), F.col("counterparty_branch"), F.lit("': "),
                        money_text(F.coalesce(F.col("_sum"), F.lit(0)).cast(TOTAL)),
                    ).alias("text"),
                ),
            )
            entries = F.sort_array(F.collect_list(text))["text"]
            figures.append(F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}")).alias(f"_{tag}_text"))
        figures += [
            _zero_sum(F.when(on_side, F.col("_sum"))).alias(f"total_{tag}"),
            F.coalesce(F.sum(F.when(on_side, F.col("_n"))), F.lit(0)).cast("bigint").alias(f"count_{tag}"),
            F.min(first).alias(f"_{tag}_first"),
            F.min_by("_name", first).alias(f"_{tag}_name"),
            F.min_by("_type", first).alias(f"_{tag}_type"),
            F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(f"_{tag}_map"),
        ]
    rolled = branch_rollup(legs).groupBy("account").agg(*figures)
    has_sent = F.col("_sent_first").isNotNull()
    text = []
    if with_text:
        text = [
            F.when(F.col("count_sent") > 0, F.col("_sent_text")).otherwise(F.lit("-")).alias("sent_text"),
            F.when(F.col("count_received") > 0, F.col("_received_text")).otherwise(F.lit("-")).alias("received_text"),
        ]
    return rolled.select(
        "account",
        F.when(has_sent, F.col("_sent_name")).otherwise(F.col("_received_name")).alias("name"),
        F.when(has_sent, F.col("_sent_type")).otherwise(F.col("_received_type")).alias("account_type"),
        "total_sent",
        "total_received",
        "count_received",
        "count_sent",
        F.when(F.col("count_sent") > 0, F.col("_sent_map")).alias("sent_by_branch"),
        F.when(F.col("count_received") > 0, F.col("_received_map")).alias("received_by_branch"),
        *text,
    )


def ledger_account_summary(ledger: DataFrame) -> DataFrame:
    """The account summary of every account in the ledger."""
    return summary_from_legs(ledger_legs(ledger))


def involved_legs(ledger: DataFrame, sel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(involved accounts per case, ledger legs worth aggregating for them).

    The involved list is materialised once. When its distinct accounts fit a broadcast
    the legs are filtered by them before aggregating; otherwise, as when a case touches
    a utility and so most accounts, every account is aggregated (partial aggregates
    shuffle far less than raw legs) and the join happens afterwards.
    """
    involved = cut_lineage(involved_accounts(sel))
    wanted = involved.where(F.col("account").isNotNull()).select("account").distinct()
    legs = ledger_legs(ledger)
    if fits_broadcast(wanted):
        legs = legs.join(F.broadcast(wanted), "account", "left_semi")
    return involved, legs


def account_profile(ledger: DataFrame, sel: DataFrame) -> DataFrame:
    """Name and type of each involved account of each case, from the whole ledger."""
    involved, legs = involved_legs(ledger, sel)
    profile = account_profile_table(legs).withColumn("_hit", F.lit(True))
    out = involved.join(profile, "account", "left")
    unknown = F.col("_hit").isNull()
    return out.select(
        "case_id",
        "account",
        F.when(unknown, F.lit("Unknown")).otherwise(F.col("name")).alias("name"),
        F.when(unknown, F.lit("Unknown")).otherwise(F.col("account_type")).alias("account_type"),
    )


def account_summary(ledger: DataFrame, sel: DataFrame, with_text: bool = False) -> DataFrame:
    """Full-ledger summary of every account each case's selection touches.

    Figures come from one pass over the legs of the involved accounts (see
    involved_legs), rolled up per account. An account's long branch texts are not moved for
    each of its cases: the cases come to them, over all shuffle partitions.
    """
    involved, legs = involved_legs(ledger, sel)
    summary = summary_from_legs(legs, with_text).withColumn("_hit", F.lit(True))
    out = dealt(involved, "account").join(summary.hint("shuffle_hash"), "account", "left")
    unknown = F.col("_hit").isNull()
    zero = F.lit(0)
    return out.select(
        "case_id",
        "account",
        F.when(unknown, F.lit("Unknown")).otherwise(F.col("name")).alias("name"),
        F.when(unknown, F.lit("Unknown")).otherwise(F.col("account_type")).alias("account_type"),
        F.coalesce("total_sent", zero.cast(TOTAL)).alias("total_sent"),
        F.coalesce("total_received", zero.cast(TOTAL)).alias("total_received"),
        F.coalesce("count_received", zero.cast("bigint")).alias("count_received"),
        F.coalesce("count_sent", zero.cast("bigint")).alias("count_sent"),
        "sent_by_branch",
        "received_by_branch",
        *(
            [F.coalesce("sent_text", F.lit("-")).alias("sent_text"),
             F.coalesce("received_text", F.lit("-")).alias("received_text")]
            if with_text else []
        ),
    )
