"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Items and documents are sets of five-word shingles. An item counts as contained when a
document holds at least 80% of the item's shingles, however long the document is.

Items are partitioned by the size of their set, in powers of two. Each partition has its own
sketch length: an item's sketch holds its smallest shingle hashes, one more than the largest
number of shingles that a match may lack. So at least one sketch hash of every contained item
occurs in the document (no match is missed), while most shingles of an item are never looked
up. Documents with a sketch hit are then verified by counting the item's shingles exactly.

Words are runs of letters, digits and non-ASCII characters in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import broadcast_if_small, cut_lineage

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 80
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def shingle_hashes(text: Column) -> Column:
    """64-bit hashes of a text's distinct five-word shingles; none below five words or for null."""
    words = F.array_remove(F.split(F.lower(text), SEPARATORS), "")

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))

    # A one-element array binds the words, so that they are split once for all shingles.
    bound = F.filter(F.array(words), lambda w: F.size(w) >= SHINGLE_WORDS)
    return F.array_distinct(F.flatten(F.transform(bound, hashes)))


def _shingles(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, F.explode(shingle_hashes(F.col("text"))).alias("shingle"))


def _item_shingles(items: DataFrame) -> DataFrame:
    """(item_id, shingle, item_shingles, in_sketch), one row per distinct shingle of an item."""
    rows = _shingles(items.where(F.col("item_id").isNotNull()).select("item_id", "text"), "item_id").distinct()
    item = Window.partitionBy("item_id")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("item_shingles"))))
    sketch = F.floor(largest * (100 - CONTAINED_PERCENT) / 100) + 1
    return (
        rows.withColumn("item_shingles", F.count(F.lit(1)).over(item))
        .withColumn("rank", F.row_number().over(item.orderBy("shingle")))
        .select("item_id", "shingle", "item_shingles", (F.col("rank") <= sketch).alias("in_sketch"))
    )


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles, containment) for every item that a document contains.

    docs: (doc_id, text), items: (item_id, text). Rows without an id or text, and texts of
    fewer than five words, match nothing. Rows that repeat an id are taken together.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    wanted = cut_lineage(_item_shingles(items))
    sketches = broadcast_if_small(wanted.where("in_sketch").select("item_id", "shingle"))
    candidates = cut_lineage(_shingles(docs, "doc_id").join(sketches, "shingle").select("doc_id", "item_id").distinct())
    found = docs.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    return (
        _shingles(found, "doc_id")
        .join(broadcast_if_small(wanted.drop("in_sketch")), "shingle")
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .distinct()
        .groupBy("doc_id", "item_id", "item_shingles")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(100 * F.col("shared") >= CONTAINED_PERCENT * F.col("item_shingles"))
        .select("doc_id", "item_id", "shared", "item_shingles", (F.col("shared") / F.col("item_shingles")).alias("containment"))
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of docs that contain no item. Rows are told apart by their texts, whatever their ids."""
    key = F.xxhash64("text")
    found = contained_items(docs.select(key.alias("doc_id"), "text"), items)
    leaked = broadcast_if_small(cut_lineage(found.select(F.col("doc_id").alias("leaked")).distinct()))
    return docs.join(leaked, key == F.col("leaked"), "left_anti")


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the benchmark table that documents contain."""
    return contained_items(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
