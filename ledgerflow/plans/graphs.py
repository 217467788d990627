"""Whole-ledger counterparty graph jobs: the name graph, neighbourhoods, filters, rings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import communities, components, graph, selection
from ledgerflow.session import work_path
from ledgerflow.sources.tables import read_ledger, read_picks

# Parameters of the shipped property-filter jobs.
NODE_FILTER_PROPERTY = "label"
NODE_FILTER_VALUES = ["Ilsa Marrowind", "Tobin Quellard", "Zoë Farrowgate", "Quennel Drossway"]
EDGE_FILTER_PROPERTY = "from"
EDGE_FILTER_VALUES = ["Brenmoor Payroll Services"]


def ledger_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ledger = read_ledger(spark, tables_dir)
    return graph.name_nodes(ledger), graph.name_edges(ledger)


def ledger_name_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct names to ``nodes`` and their pairs to ``edges`` in out_dir; returns the edges."""
    nodes, edges = ledger_graph(spark, tables_dir)
    out = out_dir or work_path(spark, "ledger_name_graph")
    nodes.write.parquet(f"{out}/nodes")
    edges.write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def ledger_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = ledger_graph(spark, tables_dir)
    picks = read_picks(spark, tables_dir)
    roots = (
        selection.pick_sets(picks)
        .where(F.col("k") == selection.KINDS.index("name"))
        .select(F.col("value").alias("name"))
        .distinct()
        .join(nodes, "name", "left_semi")
        .withColumnRenamed("name", "root")
    )
    return graph.neighbourhood(edges, roots)


def graph_filter_by_node(
    spark: SparkSession,
    tables_dir: str,
    prop: str = NODE_FILTER_PROPERTY,
    values: Sequence[str] = NODE_FILTER_VALUES,
) -> DataFrame:
    nodes, edges = ledger_graph(spark, tables_dir)
    return graph.filter_by_node_property(nodes, edges, prop, values)


def graph_filter_by_edge(
    spark: SparkSession,
    tables_dir: str,
    prop: str = EDGE_FILTER_PROPERTY,
    values: Sequence[str] = EDGE_FILTER_VALUES,
) -> DataFrame:
    nodes, edges = ledger_graph(spark, tables_dir)
    return graph.filter_by_edge_property(nodes, edges, prop, values)


def name_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = ledger_graph(spark, tables_dir)
    return components.components(nodes, edges)


def name_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = ledger_graph(spark, tables_dir)
    return communities.name_communities(nodes, edges)
