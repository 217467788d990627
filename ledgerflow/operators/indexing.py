"""Dense 0-based positions in sort order, computed without a single-task window.

A global ``row_number()`` moves all rows into one task. Instead the rows are range
partitioned and sorted, each row takes its offset inside its partition from
``monotonically_increasing_id``, and a small table of per-partition group sizes gives
each partition's starting position. The tagged rows are checkpointed so the position
arithmetic always sees the same partitioning, even after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage


def dense_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """df (distinct on group_cols + order_col) with out_col = 0, 1, 2, ... per group.

    Positions follow ascending order_col within each group; strings compare by code
    point. Null order values are expected to be filtered out beforehand.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, order_col]
    tagged = cut_lineage(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    stats = tagged.groupBy(*group_cols, "_part").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return tagged.join(stats, [*group_cols, "_part"]).select(
        *df.columns,
        (F.col("_mono") - F.col("_first") + F.col("_offset")).alias(out_col),
    )
