"""Account legs: every transfer seen once from each side.

Per-account work (totals, profiles, candles, map positions) needs each account's rows in
both roles. Splitting each transfer into a sender leg (side 0) and a receiver leg
(side 1) in one generator pass lets that logic be written once, with no second scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schema import PARTY_ATTRIBUTES

SENDER, RECEIVER = 0, 1
ROLES = ("sender", "receiver")


def account_legs(
    df: DataFrame,
    carry: Sequence[str] = ("row_ord", "ts", "amount", "txn_type"),
    attributes: Sequence[str] = PARTY_ATTRIBUTES,
    counterparty: Sequence[str] = ("account", "branch"),
) -> DataFrame:
    """Two rows per input row: side, the party's attributes and the counterparty's.

    Self-transfers and rows with null parties give both legs. ``carry`` columns are
    copied to both legs.
    """
    legs = []
    for side, (me, other) in enumerate([ROLES, ROLES[::-1]]):
        fields = [F.lit(side).alias("side")]
        fields += [F.col(f"{me}_{a}").alias(a) for a in attributes]
        fields += [F.col(f"{other}_{a}").alias(f"counterparty_{a}") for a in counterparty]
        legs.append(F.struct(*fields))
    return df.select(*carry, F.inline(F.array(*legs)))
