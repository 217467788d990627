"""Display labels built as column expressions, applied to whole tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Icons the transaction list puts before an exact type value.
TYPE_ICONS = [("Debit", "🔴"), ("Credit", "🟢")]

# Purpose keywords tested in this order, case-sensitively; the first hit picks the icon.
PURPOSE_ICONS = [
    ("Salary", "💼"),
    ("Refund", "💸"),
    ("Purchase", "🛒"),
    ("Payment", "💳"),
    ("Transfer", "💰"),
    ("Gift", "🎁"),
]

# Icons before the account summary figures.
SUMMARY_ICONS = {
    "total_sent": "💸",
    "total_received": "💰",
    "count_received": "📥",
    "count_sent": "📤",
}


def money_text(amount: Column) -> Column:
    """A decimal amount as plain text with exactly two decimals and no grouping."""
    return amount.cast("decimal(38,2)").cast("string")


def type_label(txn_type: Column) -> Column:
    out = txn_type
    for value, icon in reversed(TYPE_ICONS):
        out = F.when(txn_type == value, F.lit(f"{icon} {value}")).otherwise(out)
    return out


def purpose_label(purpose: Column) -> Column:
    out = purpose
    for keyword, icon in reversed(PURPOSE_ICONS):
        out = F.when(purpose.contains(keyword), F.concat(F.lit(f"{icon} "), purpose)).otherwise(out)
    return out


def summary_label(name: str, value: Column) -> Column:
    text = money_text(value) if name.startswith("total") else value.cast("string")
    return F.concat(F.lit(f"{SUMMARY_ICONS[name]} "), text)


def branch_map_text(branch_map: Column) -> Column:
    """A branch-to-amount map as "{'branch': 1.00, ...}" in code-point order; null map is '-'."""
    entries = F.transform(
        F.sort_array(F.map_entries(branch_map)),
        lambda e: F.concat(F.lit("'"), e["key"], F.lit("': "), money_text(e["value"])),
    )
    return F.coalesce(F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}")), F.lit("-"))


def edge_label(sender: Column, receiver: Column, amount: Column) -> Column:
    return F.concat(sender, F.lit(" -> "), receiver, F.lit(": $"), money_text(amount))
