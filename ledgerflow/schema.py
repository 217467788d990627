"""The typed ledger: 17 source columns plus the row position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Ledger columns in file order, with the spreadsheet header each one comes from.
LEDGER_FIELDS: list[tuple[str, T.DataType, str | None]] = [
    ("row_ord", T.LongType(), None),
    ("txn_id", T.LongType(), "ID"),
    ("ts", T.TimestampNTZType(), "Date and Time"),
    ("amount", MONEY, "Amount"),
    ("txn_type", T.StringType(), "Transaction Type"),
    ("purpose", T.StringType(), "Purpose of Transaction"),
    ("sender_account", T.StringType(), "Sender Account"),
    ("sender_name", T.StringType(), "Sender Name"),
    ("sender_phone", T.StringType(), "Sender Phone Number"),
    ("sender_account_type", T.StringType(), "Sender Account Type"),
    ("sender_branch", T.StringType(), "Sender Account Branch"),
    ("sender_balance", MONEY, "Sender Current Account Balance"),
    ("receiver_account", T.StringType(), "Receiver Account"),
    ("receiver_name", T.StringType(), "Receiver Name"),
    ("receiver_phone", T.StringType(), "Receiver Phone Number"),
    ("receiver_account_type", T.StringType(), "Receiver Account Type"),
    ("receiver_branch", T.StringType(), "Receiver Account Branch"),
    ("receiver_balance", MONEY, "Receiver Current Account Balance"),
]

LEDGER_COLUMNS = [name for name, _, _ in LEDGER_FIELDS]
SOURCE_COLUMNS = LEDGER_COLUMNS[1:]
LEDGER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in LEDGER_FIELDS])
HEADERS = {name: header for name, _, header in LEDGER_FIELDS if header}

# Party attributes repeated per role on every row.
PARTY_ATTRIBUTES = ["account", "name", "phone", "account_type", "branch", "balance"]


class LedgerSchemaError(ValueError):
    """A ledger column is missing or has a type that cannot be read as the ledger type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _readable(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    if isinstance(target, T.LongType):
        return isinstance(source, _INTEGRAL)
    if isinstance(target, T.DecimalType):
        if isinstance(source, _INTEGRAL):
            return True
        return (
            isinstance(source, T.DecimalType)
            and source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    if isinstance(target, T.TimestampNTZType):
        return isinstance(source, (T.TimestampNTZType, T.DateType))
    if isinstance(target, T.StringType):
        return isinstance(source, (T.StringType, T.VarcharType, T.CharType) + _INTEGRAL)
    return False


def validate_ledger(df: DataFrame) -> None:
    """Raise LedgerSchemaError naming the first ledger column that is absent or unreadable."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype, _ in LEDGER_FIELDS:
        if name not in fields:
            raise LedgerSchemaError(f"ledger column {name!r} is missing")
        if not _readable(fields[name], dtype):
            raise LedgerSchemaError(
                f"ledger column {name!r} has type {fields[name].simpleString()}, "
                f"which cannot be read as {dtype.simpleString()}"
            )


def to_ledger(df: DataFrame) -> DataFrame:
    """Validate df and project it onto the 18 ledger columns with their ledger types."""
    validate_ledger(df)
    return df.select([F.col(n).cast(t).alias(n) for n, t, _ in LEDGER_FIELDS])
