"""Typing, validation and bookkeeping of workbook rows, all as Spark expressions.

Times are day serials in the file's date system (1900: serial 0 is 1899-12-30;
1904: serial 0 is 1904-01-01) rounded to the nearest second, or text exactly of form
YYYY-MM-DD HH:MM:SS. Money cells must be numeric and are rounded to the cent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.indexing import dense_positions
from ledgerflow.schema import LEDGER_FIELDS, MONEY, SOURCE_COLUMNS
from ledgerflow.sources.workbooks import MISSING_HEADER, OK, UNREADABLE, latest_versions, raw_sheet_rows

EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)
TIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
MONEY_COLUMNS = ["amount", "sender_balance", "receiver_balance"]
TEXT_COLUMNS = [n for n, t, _ in LEDGER_FIELDS if t.simpleString() == "string"]

# Reject reasons in the order they are tested.
REJECT_REASONS = [("bad_time", ["ts"]), ("bad_amount", ["amount"]), ("bad_balance", ["sender_balance", "receiver_balance"])]


def _kind(c: str) -> Column:
    return F.col(f"k_{c}")


def _text(c: str) -> Column:
    return F.col(f"v_{c}")


def cell_time(kind: Column, text: Column, date1904: Column) -> Column:
    epoch = F.when(date1904, F.lit(EPOCH_1904)).otherwise(F.lit(EPOCH_1900)).cast("timestamp_ntz")
    serial = text.try_cast("decimal(38,10)")
    # Serials outside the years 1 to 9999 are no dates.
    serial = F.when(serial.between(-693_000, 2_957_000), serial)
    seconds = F.round(serial * 86400, 0).cast("decimal(18,6)")
    from_serial = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    parts = [F.regexp_extract(text, TIME_TEXT, i).cast("int") for i in range(1, 7)]
    from_text = F.when(text.rlike(TIME_TEXT), F.try_make_timestamp_ntz(*parts))
    return F.when(kind == "n", from_serial).when(kind == "s", from_text)


def _integer_text(text: Column) -> Column:
    whole = text.try_cast("decimal(38,10)").try_cast("bigint")
    return F.when(text.rlike(r"^-?[0-9]+$"), text).otherwise(whole.cast("string"))


def typed_rows(raw: DataFrame) -> DataFrame:
    """Data rows of readable files with typed ledger values and their reject reason."""
    rows = raw.where(F.col("status") == OK)
    out = [
        F.col("file_id"),
        F.col("file_name").alias("source_file"),
        F.col("sheet_row"),
        F.when(_kind("txn_id") == "n", _text("txn_id").try_cast("decimal(38,10)").try_cast("bigint"))
        .otherwise(_text("txn_id").try_cast("bigint"))
        .alias("txn_id"),
        cell_time(_kind("ts"), _text("ts"), F.col("date1904")).alias("ts"),
    ]
    for c in SOURCE_COLUMNS[2:]:
        if c in MONEY_COLUMNS:
            out.append(F.when(_kind(c) == "n", _text(c).try_cast(MONEY.simpleString())).alias(c))
        else:
            out.append(F.when(_kind(c) == "n", _integer_text(_text(c))).otherwise(_text(c)).alias(c))
    checked = ["ts", *MONEY_COLUMNS]
    present = [_text(c).isNotNull().alias(f"_has_{c}") for c in checked]
    bad = {c: F.col(f"_has_{c}") & F.col(c).isNull() for c in checked}
    reason = F.lit(None).cast("string")
    for name, cols in reversed(REJECT_REASONS):
        cond = F.lit(False)
        for c in cols:
            cond = cond | bad[c]
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return rows.select(*out, "file_name", _text("ts").alias("raw_time"), *present).select(
        "*", reason.alias("reason")
    )


LEDGER_OUT = ["file_id", "source_file", "sheet_row", *SOURCE_COLUMNS]


def ingested(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).select(*LEDGER_OUT)


def with_row_order(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Ingested rows with row_ord, so that they can serve as a ledger.

    Rows are in the order of their file's modified_at, then file_id, then sheet row. A sheet
    has at most 2^20 rows.
    """
    files = workbooks.select("file_id", F.struct("modified_at", "file_id").alias("place"))
    numbered = dense_positions(files, [], "place", "file_no").select("file_id", "file_no")
    row_ord = F.shiftleft("file_no", 20) + F.col("sheet_row") - 1
    return rows.join(numbered, "file_id").withColumn("row_ord", row_ord).drop("file_no")


def version_changes(workbooks: DataFrame, raw: DataFrame) -> DataFrame:
    """(file_id, previous_file_id, change, ledger columns): how each version differs from the one before.

    raw holds the sheet rows of all versions. Versions that can't be read are passed over.
    change is the number of copies of a row in the newer version less that in the older one.
    Every row counts for its own version and against the next, so one aggregate compares all.
    """
    unusable = raw.where(F.col("status") != OK).select("file_id")
    versions = Window.partitionBy("file_name").orderBy("modified_at", "file_id")
    chain = workbooks.select("file_id", "file_name", "modified_at").join(unusable, "file_id", "left_anti").select(
        "file_id", F.lag("file_id").over(versions).alias("older"), F.lead("file_id").over(versions).alias("newer")
    )
    here = F.struct("file_id", F.col("older").alias("previous_file_id"), F.lit(1).alias("n"))
    there = F.struct(F.col("newer").alias("file_id"), F.col("file_id").alias("previous_file_id"), F.lit(-1).alias("n"))
    sides = ingested(typed_rows(raw)).join(chain, "file_id").select(*SOURCE_COLUMNS, F.inline(F.array(here, there)))
    return (
        sides.where("file_id is not null and previous_file_id is not null")
        .groupBy("file_id", "previous_file_id", *SOURCE_COLUMNS).agg(F.sum("n").alias("change")).where("change != 0")
        .select("file_id", "previous_file_id", "change", *SOURCE_COLUMNS)
    )


def rejects(raw: DataFrame, typed: DataFrame) -> DataFrame:
    files = raw.where(F.col("status").isin(UNREADABLE, MISSING_HEADER)).select(
        "file_id", "file_name", F.lit(None).cast("int").alias("sheet_row"), F.col("status").alias("reason")
    )
    rows = typed.where(F.col("reason").isNotNull()).select("file_id", "file_name", "sheet_row", "reason")
    return files.unionByName(rows)


def parsed_times(typed: DataFrame) -> DataFrame:
    return typed.select(
        "file_id",
        "sheet_row",
        F.col("raw_time").alias("raw_text"),
        "ts",
        (~(F.col("raw_time").isNotNull() & F.col("ts").isNull())).alias("ok"),
    )


def latest_raw(workbooks: DataFrame) -> DataFrame:
    versions = workbooks.join(latest_versions(workbooks), "file_id", "left_semi")
    return raw_sheet_rows(versions)


def inventory(workbooks: DataFrame, raw: DataFrame, typed: DataFrame) -> DataFrame:
    latest = latest_versions(workbooks).withColumn("_latest", F.lit(True))
    status = raw.groupBy("file_id").agg(F.max(F.col("status").isin(UNREADABLE, MISSING_HEADER)).alias("_bad"))
    counts = typed.groupBy("file_id").agg(
        F.count_if(F.col("reason").isNull()).alias("_rows"), F.count_if(F.col("reason").isNotNull()).alias("_rej")
    )
    meta = workbooks.select("file_id", "file_name", "modified_at")
    joined = meta.join(latest, "file_id", "left").join(status, "file_id", "left").join(counts, "file_id", "left")
    state = (
        F.when(F.col("_latest").isNull(), "superseded")
        .when(F.coalesce(F.col("_bad"), F.lit(False)), "unreadable")
        .otherwise("loaded")
    )
    loaded = state == "loaded"
    return joined.select(
        "file_id",
        "file_name",
        "modified_at",
        state.alias("status"),
        F.when(loaded, F.coalesce("_rows", F.lit(0))).cast("bigint").alias("data_rows"),
        F.when(loaded, F.coalesce("_rej", F.lit(0))).cast("bigint").alias("rejected_rows"),
    )
