"""Exact money arithmetic kept in 64-bit cents, so aggregates stay hash-based."""

from __future__ import annotations

from pyspark.sql import Column


def to_cents(amount: Column) -> Column:
    """A decimal(18,2) or decimal(19,2) value as a whole number of cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column, precision: int = 19) -> Column:
    return (cents.cast(f"decimal({precision},0)") / 100).cast(f"decimal({precision},2)")
