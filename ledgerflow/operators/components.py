"""Connected components of the name graph by alternating large-star and small-star.

The method follows Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014): each round links every node to the smallest label in its neighbourhood,
and converges in a logarithmic number of rounds. Edges are kept as (hi, lo) pairs with
hi > lo; at the fixed point every non-root node points straight at its component's
smallest name. Each round's edges are checkpointed to keep the plan short. So are the aggregates
that rows are joined with: Spark then splits the rows of a hub over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage

# Rounds are O(log^2 n) in the worst case and far fewer in practice; this guard only
# turns a would-be endless loop into an error, never into a partial answer.
MAX_ROUNDS = 1000


def _canonical(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    low = cut_lineage(both.groupBy("u").agg(F.min("v").alias("m")))
    linked = both.join(low, "u").where(F.col("v") > F.col("u"))
    return _canonical(linked.select(F.col("v").alias("u"), F.least("m", "u").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    low = cut_lineage(edges.groupBy("hi").agg(F.min("lo").alias("m")))
    spokes = edges.join(low, "hi").select(F.col("lo").alias("u"), F.col("m").alias("v"))
    centre = low.select(F.col("hi").alias("u"), F.col("m").alias("v"))
    return _canonical(spokes.unionByName(centre))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every upper end has a single lower end that is no edge's upper end.

    Then every edge joins a node to its star's centre, which is smaller than all of the
    star's nodes, and distinct stars share no node: each star is a whole component.
    """
    two_centres = edges.groupBy("hi").count().where(F.col("count") > 1)
    if two_centres.limit(1).count() > 0:
        return False
    centres_that_point = edges.select(F.col("lo").alias("hi")).join(edges, "hi", "left_semi")
    return centres_that_point.limit(1).count() == 0


def star_edges(edges: DataFrame) -> DataFrame:
    """Iterate to the fixed point on undirected edges (name_a, name_b)."""
    current = cut_lineage(
        _canonical(edges.select(F.col("name_a").alias("u"), F.col("name_b").alias("v")))
    )
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(current):
            return current
        current = cut_lineage(_small_star(_large_star(current)))
    raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(name, component, size): component is the smallest name connected to the node."""
    stars = star_edges(edges)
    labelled = nodes.join(stars.withColumnRenamed("hi", "name"), "name", "left").select(
        "name", F.coalesce("lo", "name").alias("component")
    )
    sizes = cut_lineage(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labelled.join(sizes, "component").select("name", "component", "size")
