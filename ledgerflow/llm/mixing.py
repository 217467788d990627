"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed position in its source: a hash of its id and text. A source's target is
met by taking all documents a whole number of times, and those below a hash threshold once
more. The threshold is found by nested histograms: words are summed by source and hash
bucket, the bucket in which the budget runs out is split into finer buckets, and so on
until it holds a single document. Only that boundary bucket is looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import WORD
from ledgerflow.operators.indexing import dense_positions
from ledgerflow.session import broadcast_if_small, cut_lineage

HASH_BITS = 60
LEVEL_BITS = 12
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(column: str = "text") -> Column:
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def _position() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def _targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """(source, source_size, target): all words shared out by weight under the caps."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = dense_positions(totals.where(F.col("source").isNotNull()), [], "source", "rank")
    rank_of_null = named.agg(F.count(F.lit(1)).alias("rank"))
    unnamed = totals.where(F.col("source").isNull()).crossJoin(F.broadcast(rank_of_null))
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = cut_lineage(
        named.unionByName(unnamed).select(
            "source",
            "source_size",
            F.get(table, (F.col("rank") % len(weights)).cast("int")).alias("weight"),
            (F.col("source_size") * float(max_repeats)).alias("cap"),
        )
    )
    # Each pass closes the sources whose share exceeds their cap and raises the others'
    # share per unit of weight; it ends once no further source closes.
    level, closed = 0.0, -1
    while True:
        over = F.col("cap") <= F.col("weight") * level
        row = ranked.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(over, F.col("cap"))).alias("capped"),
            F.sum(F.when(~over, F.col("weight"))).alias("open"),
            F.count(F.when(over, 1)).alias("closed"),
        ).first()
        if row["closed"] == closed or not row["open"]:
            break
        closed = row["closed"]
        level = (row["all"] - (row["capped"] or 0.0)) / row["open"]
    return ranked.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mixing_plan(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source: its size, target, whole repeats and the hash threshold of one more.

    sizes: (source, size, position). Sources in code-point order, null last, take the
    weights in turn. The words taken differ from the target by at most half of one
    document (or of one group of rows that share both id and text).
    """
    targets = _targets(sizes, weights, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    state = cut_lineage(
        targets.withColumn("repeats", F.floor(ratio))
        .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long"))
        .withColumn("open", F.col("budget") > 0)
    )
    shift = HASH_BITS
    while shift > 0:
        above, shift = shift, max(0, shift - LEVEL_BITS)
        s = broadcast_if_small(state.where("open").select(F.col("source").alias("s"), "threshold", "budget"))
        bucket = F.shiftright("position", shift)
        sums = (
            sizes.join(s, F.col("source").eqNullSafe(F.col("s")))
            .where(F.shiftright("position", above) == F.shiftright("threshold", above))
            .groupBy("s", bucket.alias("bucket"), "budget")
            .agg(F.sum("size").alias("words"), (F.min("position") == F.max("position")).alias("single"))
        )
        # At most 2^LEVEL_BITS buckets per source reach this window.
        upto = Window.partitionBy("s").orderBy("bucket")
        edge = (
            sums.withColumn("upto", F.sum("words").over(upto))
            .where(F.col("upto") > F.col("budget"))
            .groupBy("s")
            .agg(F.min_by(F.struct("bucket", "words", "upto", "single"), "bucket").alias("edge"))
        )
        before = F.col("edge.upto") - F.col("edge.words")
        left = F.col("budget") - before
        done = F.col("edge.single") | F.lit(shift == 0)
        closer = done & (2 * left >= F.col("edge.words"))
        start = F.shiftleft(F.col("edge.bucket") + closer.cast("long"), shift)
        state = cut_lineage(
            state.join(edge, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "repeats",
                F.when(F.col("edge").isNull(), F.col("budget")).otherwise(left).alias("budget"),
                F.when(F.col("edge").isNull(), F.col("threshold")).otherwise(start).alias("threshold"),
                (F.col("open") & F.col("edge").isNotNull() & ~done).alias("open"),
            )
        )
        if state.where("open").limit(1).count() == 0:
            break
    return state.select("source", "source_size", "target", "repeats", "threshold")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count().alias("size"), _position().alias("position"))


def _taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """rows (source, size, position, ...) with the plan's figures and the words taken."""
    p = broadcast_if_small(plan).withColumnRenamed("source", "plan_source")
    copies = F.col("repeats") + (F.col("position") < F.col("threshold")).cast("long")
    return rows.join(p, F.col("source").eqNullSafe(F.col("plan_source")), "left").withColumn(
        "taken", F.col("size") * copies
    )


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of docs.

    taken is the number of words the mix takes from the row, repeats counted: always a
    whole multiple of its size, at most max_repeats times. Null texts have size 0.
    """
    sizes = cut_lineage(_sized(docs))
    return _taken(sizes, mixing_plan(sizes, weights, max_repeats)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """The rows of docs that the mix takes, each with ``taken``, its words in the mix."""
    plan = mixing_plan(cut_lineage(_sized(docs)), weights, max_repeats)
    rows = docs.drop("taken").select(
        F.struct("*").alias("document"), "source", word_count().alias("size"), _position().alias("position")
    )
    return _taken(rows, plan).where(F.col("taken") > 0).select("document.*", "taken")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the documents table, with sources weighted 5, 2 and 1 in turn."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
