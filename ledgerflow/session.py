"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a lookup table that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Lineage cuts and job outputs without an explicit location live below it, so
    they survive the loss of any executor. In local mode a session may name no folder; one
    inside the SQL warehouse is used then. On a cluster that is an error, as the warehouse
    may lie on a single machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_ledgerflow_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and read it back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """df with its rows dealt over the shuffle partitions by keys."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def bucketed(df: DataFrame, *keys: str) -> DataFrame:
    """Materialise df, already dealt by keys, as a bucketed table in the shared checkpoint folder.

    Joins on just these keys and groupings that include them leave its rows where they are, which
    saves repeated rounds from moving a large table. The catalogue keeps no entry.
    """
    spark, name = df.sparkSession, f"ledgerflow_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, *keys).options(compression="zstd", path=work_path(spark, "buckets")).saveAsTable(name)
    table = spark.table(name).select("*")
    spark.sql(f"drop table {name}")
    return table


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Count df and tell whether it is small enough to ship whole to every task.

    Meant for lookup tables whose size is not tied to the ledger, such as case picks.
    The limit defaults to BROADCAST_MAX_ROWS, read at call time.
    """
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return df.count() <= limit


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark df for broadcast only after counting it; larger inputs stay shuffle joins."""
    return broadcast_if(df, fits_broadcast(df, max_rows))


def ship_package_code() -> None:
    """Send this package's functions to Python workers by value.

    Tasks that run Python (the workbook reader) then work on executors where the
    package is not installed, as well as where it is shipped with ``--py-files``.
    """
    from pyspark import cloudpickle

    import ledgerflow

    cloudpickle.register_pickle_by_value(ledgerflow)
