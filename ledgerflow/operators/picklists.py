"""The dashboard's pick lists: sorted distinct names, phones and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.indexing import dense_positions


def pick_list(ledger: DataFrame, kind: str) -> DataFrame:
    """Distinct non-null values of one kind over both roles, positioned in code-point order."""
    values = (
        ledger.select(F.explode(F.array(f"sender_{kind}", f"receiver_{kind}")).alias(kind))
        .where(F.col(kind).isNotNull())
        .distinct()
    )
    return dense_positions(values, [], kind, "position")
