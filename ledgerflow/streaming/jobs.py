"""Streaming jobs: account totals, case figures, daily candles, sessions and workbook upserts.

Each job reads arriving Parquet files with the file source, whose checkpoint records
which files every batch read. Account totals and daily candles are streaming
aggregations whose running state lives in Spark's state store; the case figures and
the workbook ledger merge each micro-batch with what earlier ones left. Every sink writes
only what a batch changes (see ``versioned``), and replayed batches never double a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import accounts, candles, selection, sessions
from ledgerflow.operators import workbook_rows as wr
from ledgerflow.schema import to_ledger
from ledgerflow.session import cut_lineage
from ledgerflow.sources.workbooks import raw_sheet_rows
from ledgerflow.streaming.sources import TRANSFER_SCHEMA, WORKBOOK_SCHEMA, parquet_stream
from ledgerflow.streaming.versioned import BatchTable

TOTAL = "decimal(28,2)"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# Account totals.

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("total_sent", T.DecimalType(28, 2)),
        T.StructField("total_received", T.DecimalType(28, 2)),
        T.StructField("count_sent", T.LongType()),
        T.StructField("count_received", T.LongType()),
    ]
)


def upsert(table: BatchTable):
    """A foreachBatch sink that writes a batch's updated rows to a table with keys."""
    return lambda updated, batch_id: table.write(updated, batch_id)


def _run_update(aggregated: DataFrame, handler, checkpoint: str) -> None:
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stream_account_totals(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-account totals current as transfer files arrive; returns the table.

    The running totals are a streaming aggregation whose partial sums live in Spark's
    state store; each batch emits only the accounts it changed, which the sink merges
    into the totals table by account.
    """
    table = BatchTable(spark, f"{state_dir}/account_totals", TOTALS_SCHEMA, ["account"])
    stream = parquet_stream(spark, source, TRANSFER_SCHEMA, files_per_batch)
    totals = accounts.account_totals(accounts.ledger_legs(to_ledger(stream)))
    _run_update(totals, upsert(table), f"{state_dir}/checkpoint")
    return table.latest()


# Case figures.

CASE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(28, 2)),
    ]
)
CASE_ACCOUNTS_SCHEMA = T.StructType([T.StructField("case_id", T.LongType()), T.StructField("account", T.StringType())])


def stream_kpi_totals(
    spark: SparkSession, source: str, picks: DataFrame, state_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep every case's count, amount and distinct involved accounts current.

    Each batch selects its transfers once. Their sums are added to those of the cases that
    they touch, and their (case, account) pairs join the pairs seen before. The figures are
    written to a new folder below ``figures`` and read back, so both come from the same files.
    """
    counts = BatchTable(spark, f"{state_dir}/case_counts", CASE_COUNTS_SCHEMA, ["case_id"])
    pairs = BatchTable(spark, f"{state_dir}/case_accounts", CASE_ACCOUNTS_SCHEMA, ["case_id", "account"])
    columns = ["amount", "sender_account", "receiver_account"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        selected = cut_lineage(selection.select_transactions(to_ledger(batch), picks, columns=columns))
        added = selected.groupBy("case_id").agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
        before = counts.before(batch_id).join(added.select("case_id"), "case_id", "left_semi")
        sums = before.unionByName(added).groupBy("case_id").agg(
            F.sum("txn_count").alias("txn_count"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast(TOTAL).alias("total_amount")
        )
        pairs.write(selection.involved_accounts(selected), batch_id)
        counts.write(sums, batch_id)

    _run(parquet_stream(spark, source, TRANSFER_SCHEMA, files_per_batch), handle, f"{state_dir}/checkpoint")
    accounts_per_case = pairs.latest().groupBy("case_id").agg(F.count(F.lit(1)).alias("involved_accounts"))
    figures = (
        selection.active_cases(picks)
        .join(counts.latest(), "case_id", "left")
        .join(accounts_per_case, "case_id", "left")
        .select(
            "case_id",
            F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
            F.coalesce("total_amount", F.lit(0)).cast(TOTAL).alias("total_amount"),
            F.coalesce("involved_accounts", F.lit(0)).cast("bigint").alias("involved_accounts"),
        )
    )
    path = f"{state_dir}/figures/{uuid.uuid4().hex[:12]}"
    figures.write.parquet(path)
    return spark.read.parquet(path)


# Daily candles in arrival order.

CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("side", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("txn_type", T.StringType()),
    ]
    + [T.StructField(c, T.DecimalType(19, 2)) for c in candles.CANDLE_VALUES]
)


def stream_daily_candles(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Maintain daily candles as transfers arrive; late rows update their own past day.

    A streaming aggregation keeps each candle's partial state (first and last value with
    their arrival position, extremes) in Spark's state store. No watermark is set, so a
    row of any lateness still reaches its day; the state grows with the number of
    candles, not with rows. Each batch upserts the candles it changed.
    """
    table = BatchTable(spark, f"{state_dir}/daily_candles", CANDLE_SCHEMA, candles.CANDLE_KEYS)
    stream = parquet_stream(spark, source, TRANSFER_SCHEMA, files_per_batch)
    rows = candles.candle_inputs(to_ledger(stream), carry=["row_ord"])
    agg = rows.groupBy(*candles.CANDLE_KEYS).agg(*candles.candle_aggregates(F.col("row_ord")))
    _run_update(candles.finish_candles(agg, candles.CANDLE_KEYS), upsert(table), f"{state_dir}/checkpoint")
    return table.latest()


# Account sessions.

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("started", T.TimestampNTZType()),
        T.StructField("ended", T.TimestampNTZType()),
        T.StructField("transfers", T.LongType()),
        T.StructField("amount", T.DecimalType(28, 2)),
    ]
)


def stream_account_sessions(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep each account's bursts of activity current as transfers arrive; returns the table.

    Spark's session windows drop rows behind the watermark. Here a row of any lateness
    counts: each batch is merged with the stored sessions of its accounts, and may extend
    or join them. Sessions that were joined stay in the table without transfers, and are left
    out when it is read.
    """
    table = BatchTable(spark, f"{state_dir}/account_sessions", SESSION_SCHEMA, ["account", "started"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = cut_lineage(sessions.hourly_activity(to_ledger(batch)))
        table.write(sessions.changed_sessions(table.before(batch_id).where("transfers > 0"), arrived), batch_id)

    _run(parquet_stream(spark, source, TRANSFER_SCHEMA, files_per_batch), handle, f"{state_dir}/checkpoint")
    return table.latest().where("transfers > 0")


# Workbook upserts.

VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)
INGEST_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("source_file", T.StringType()), T.StructField("sheet_row", T.IntegerType())]
    + [f for f in TRANSFER_SCHEMA.fields if f.name not in ("row_ord", "source_file", "loaded_at")]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _latest_ids(versions: DataFrame) -> DataFrame:
    return versions.groupBy("file_name").agg(
        F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id")
    )


def stream_workbook_upsert(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Keep the workbook ledger and quarantine current as file versions arrive.

    Per batch, the newest version of each file name is found over every version seen (a
    small table, one row per upload). Only versions that became newest are parsed. The
    ledger is the stored rows of each name's newest version, so a newer version replaces all
    rows of the older one, and an older version arriving late changes nothing. Returns
    (ledger, quarantine).
    """
    versions = BatchTable(spark, f"{state_dir}/versions", VERSIONS_SCHEMA)
    rows = BatchTable(spark, f"{state_dir}/rows", INGEST_SCHEMA)
    rejected = BatchTable(spark, f"{state_dir}/rejects", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = versions.before(batch_id)
        arrived = batch.select(*VERSIONS_SCHEMA.fieldNames())
        changed = _latest_ids(before.unionByName(arrived)).join(_latest_ids(before), ["file_name", "file_id"], "left_anti")
        raw = cut_lineage(raw_sheet_rows(batch.join(changed.select("file_id"), "file_id", "left_semi")))
        typed = wr.typed_rows(raw)
        rows.write(wr.ingested(typed), batch_id)
        rejected.write(wr.rejects(raw, typed), batch_id)
        versions.write(arrived, batch_id)

    _run(parquet_stream(spark, source, WORKBOOK_SCHEMA, files_per_batch), handle, f"{state_dir}/checkpoint")
    newest = _latest_ids(versions.latest()).select("file_id")
    return rows.latest().join(newest, "file_id", "left_semi").select(*INGEST_SCHEMA.fieldNames()), rejected.latest().join(
        newest, "file_id", "left_semi"
    ).select(*QUARANTINE_SCHEMA.fieldNames())
