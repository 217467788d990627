"""Streaming readers for arriving transfer and workbook files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSFER_SCHEMA = T.StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}}
            for n, t in [
                ("row_ord", "long"), ("txn_id", "long"), ("ts", "timestamp_ntz"), ("amount", "decimal(18,2)"),
                ("txn_type", "string"), ("purpose", "string"),
                ("sender_account", "string"), ("sender_name", "string"), ("sender_phone", "string"),
                ("sender_account_type", "string"), ("sender_branch", "string"), ("sender_balance", "decimal(18,2)"),
                ("receiver_account", "string"), ("receiver_name", "string"), ("receiver_phone", "string"),
                ("receiver_account_type", "string"), ("receiver_branch", "string"),
                ("receiver_balance", "decimal(18,2)"), ("source_file", "string"), ("loaded_at", "timestamp_ntz"),
            ]
        ],
    }
)

WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, for streaming a single Parquet file.

    The file source watches folders or globs; a bracketed last character keeps the
    pattern equal to the one path.
    """
    return f"{path[:-1]}[{path[-1]}]"


def parquet_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)
