"""Counterparty graphs keyed by party name, as vertex and edge tables.

The name graph is undirected and unweighted: one edge per distinct unordered pair of
sender and receiver names, self-pairs kept. Neighbourhoods, induced subgraphs and
property filters are joins against these tables, so hubs are handled by adaptive
skew-join splitting rather than by per-node loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_edges(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct unordered (name_a <= name_b) pairs of rows with both names non-null."""
    s, r = F.col("sender_name"), F.col("receiver_name")
    return (
        df.where(s.isNotNull() & r.isNotNull())
        .select(*keys, F.least(s, r).alias("name_a"), F.greatest(s, r).alias("name_b"))
        .distinct()
    )


def name_nodes(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return (
        df.select(*keys, F.explode(F.array("sender_name", "receiver_name")).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def symmetric(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Both directions of every non-loop edge as (src, dst)."""
    e = edges.where(F.col("name_a") != F.col("name_b"))
    fwd = e.select(*keys, F.col("name_a").alias("src"), F.col("name_b").alias("dst"))
    back = e.select(*keys, F.col("name_b").alias("src"), F.col("name_a").alias("dst"))
    return fwd.unionByName(back)


def neighbourhood(edges: DataFrame, roots: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, root, node, hop) for nodes within two hops of each root; smallest hop kept.

    roots has columns (keys, root). The first hop is deduplicated before the second,
    so a root that reaches a hub through several paths expands it once.
    """
    keys = list(keys)
    adj = symmetric(edges, keys)
    hop0 = roots.select(*keys, "root", F.col("root").alias("node"), F.lit(0).alias("hop"))
    hop1 = (
        roots.join(adj.withColumnRenamed("src", "root"), [*keys, "root"])
        .select(*keys, "root", F.col("dst").alias("node"))
        .distinct()
    )
    hop2 = hop1.join(
        adj.withColumnRenamed("src", "node"), [*keys, "node"]
    ).select(*keys, "root", F.col("dst").alias("node"), F.lit(2).alias("hop"))
    return (
        hop0.unionByName(hop1.withColumn("hop", F.lit(1)))
        .unionByName(hop2)
        .groupBy(*keys, "root", "node")
        .agg(F.min("hop").cast("int").alias("hop"))
    )


def induced_subgraph(nodes: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Given nodes (keys, name) and edges (keys, name_a, name_b): the induced subgraph.

    Output rows: item 'node' with name_a = node and name_b null, and item 'edge' for
    every edge with both ends among the nodes.
    """
    keys = list(keys)
    a = nodes.select(*keys, F.col("name").alias("name_a"))
    b = nodes.select(*keys, F.col("name").alias("name_b"))
    kept = edges.join(a, [*keys, "name_a"], "left_semi").join(b, [*keys, "name_b"], "left_semi")
    node_rows = nodes.select(
        *keys, F.lit("node").alias("item"), F.col("name").alias("name_a"), F.lit(None).cast("string").alias("name_b")
    )
    edge_rows = kept.select(*keys, F.lit("edge").alias("item"), "name_a", "name_b")
    return node_rows.unionByName(edge_rows)


def filter_by_node_property(
    nodes: DataFrame, edges: DataFrame, prop: str, values: Sequence[str]
) -> DataFrame:
    """Nodes whose property (as text) is one of values, then their induced subgraph.

    Node properties are id and label, both the name. A null never matches and no match
    gives an empty graph.
    """
    props = nodes.select("name", F.col("name").alias("id"), F.col("name").alias("label"))
    chosen = props.where(F.col(prop).cast("string").isin(list(values))).select("name")
    return induced_subgraph(chosen, edges)


def filter_by_edge_property(
    nodes: DataFrame, edges: DataFrame, prop: str, values: Sequence[str]
) -> DataFrame:
    """Both ends of edges whose property is one of values, then their induced subgraph.

    Edge properties are from = name_a, to = name_b and width = 1.
    """
    props = edges.select(
        "name_a", "name_b", F.col("name_a").alias("from"), F.col("name_b").alias("to"), F.lit(1).alias("width")
    )
    hit = props.where(F.col(prop).cast("string").isin(list(values)))
    chosen = hit.select(F.explode(F.array("name_a", "name_b")).alias("name")).distinct()
    return induced_subgraph(chosen, edges)


def export_records(nodes: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Graph viewer records: nodes as {id, label}, edges as {src, dst, width: 1}."""
    keys = list(keys)
    none = F.lit(None).cast("string")
    node_rows = nodes.select(
        *keys, F.lit("node").alias("item"), F.col("name").alias("id"), F.col("name").alias("label"),
        none.alias("src"), none.alias("dst"), F.lit(None).cast("int").alias("width"),
    )
    edge_rows = edges.select(
        *keys, F.lit("edge").alias("item"), none.alias("id"), none.alias("label"),
        F.col("name_a").alias("src"), F.col("name_b").alias("dst"), F.lit(1).alias("width"),
    )
    return node_rows.unionByName(edge_rows)


def write_export(records: DataFrame, path: str, keys: Sequence[str] = ()) -> None:
    """Write export records as JSON lines, one folder per key value (such as case_id)."""
    writer = records.write
    if keys:
        writer = writer.partitionBy(*keys)
    writer.json(path)
