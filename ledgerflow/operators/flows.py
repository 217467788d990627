"""Cash-flow diagram data: indexed party names and one link per selected row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.indexing import dense_positions

TOTAL = "decimal(28,2)"


def case_names(sel: DataFrame) -> DataFrame:
    """Distinct non-null sender or receiver names per case."""
    return (
        sel.select("case_id", F.explode(F.array("sender_name", "receiver_name")).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def flow_nodes(sel: DataFrame) -> DataFrame:
    """Names per case with a dense index in ascending code-point order."""
    return dense_positions(case_names(sel), ["case_id"], "name", "node_index")


def _named_rows(sel: DataFrame) -> DataFrame:
    return sel.where(F.col("sender_name").isNotNull() & F.col("receiver_name").isNotNull())


def _attach_indexes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    src = nodes.select("case_id", F.col("name").alias("sender_name"), F.col("node_index").alias("source"))
    dst = nodes.select("case_id", F.col("name").alias("receiver_name"), F.col("node_index").alias("target"))
    return df.join(src, ["case_id", "sender_name"]).join(dst, ["case_id", "receiver_name"])


def flow_links(sel: DataFrame, nodes: DataFrame) -> DataFrame:
    """One link per selected row with both names, repeats included."""
    rows = _named_rows(sel).select("case_id", "sel_ord", "sender_name", "receiver_name", "amount")
    return _attach_indexes(rows, nodes).select(
        "case_id", "sel_ord", "source", "target", F.col("amount").alias("value")
    )


def flow_links_aggregated(sel: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links summed per node pair; rows are grouped by name pair before the index join."""
    pairs = _named_rows(sel).groupBy("case_id", "sender_name", "receiver_name").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("value"),
        F.count(F.lit(1)).alias("links"),
    )
    return _attach_indexes(pairs, nodes).select("case_id", "source", "target", "value", "links")
