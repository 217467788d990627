"""Per-case jobs: the dashboard's views for every investigation case at once.

Each job reads the ledger and the case picks, selects every case's rows in one pass
over the ledger and computes its view for all cases together, keyed by case_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import labels
from ledgerflow.operators import accounts, approx, candles, flows, geo, graph, metrics, selection
from ledgerflow.operators.legs import RECEIVER, SENDER
from ledgerflow.session import bucketed, cut_lineage, dealt, work_path
from ledgerflow.sources.tables import read_ledger, read_picks

SUMMARY_FIGURES = ["total_sent", "total_received", "count_received", "count_sent"]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_ledger(spark, tables_dir), read_picks(spark, tables_dir)


def case_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, picks = _inputs(spark, tables_dir)
    return selection.select_transactions(ledger, picks)


# Columns each family of multi-view jobs reads from the selection.
NAME_COLUMNS = ["sender_name", "receiver_name"]
FLOW_COLUMNS = [*NAME_COLUMNS, "amount"]
GEO_COLUMNS = [*FLOW_COLUMNS, "sender_branch", "receiver_branch"]
CANDLE_COLUMNS = [
    "ts", "amount", "txn_type", "sender_account", "sender_name", "sender_balance",
    "receiver_account", "receiver_name", "receiver_balance",
]


def shared_selection(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The selection cut to the given columns and materialised once.

    Jobs that read the selection in two or more ways (nodes and edges, candles and
    senders) then scan the ledger once instead of once per use.
    """
    ledger, picks = _inputs(spark, tables_dir)
    return cut_lineage(selection.select_transactions(ledger, picks, columns=columns))


def select_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_selection(spark, tables_dir).select("case_id", "match_kind", "sel_ord", "row_ord")


def select_transactions_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, picks = _inputs(spark, tables_dir)
    return selection.select_transactions_distinct(ledger, picks, columns=["row_ord"]).select(
        "case_id", "row_ord", "sel_ord"
    )


def case_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases whose selections share transfers or accounts, to merge investigations."""
    ledger, picks = _inputs(spark, tables_dir)
    columns = ["row_ord", "sender_account", "receiver_account"]
    return selection.case_overlap(cut_lineage(selection.select_transactions_distinct(ledger, picks, columns=columns)))


def filter_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_by_kind(*_inputs(spark, tables_dir), "name")


def filter_by_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_by_kind(*_inputs(spark, tables_dir), "phone")


def filter_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_by_kind(*_inputs(spark, tables_dir), "account")


def involved_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.involved_accounts(case_selection(spark, tables_dir))


def account_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, picks = _inputs(spark, tables_dir)
    return accounts.account_profile(ledger, selection.select_transactions(ledger, picks))


def account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, picks = _inputs(spark, tables_dir)
    return accounts.account_summary(ledger, selection.select_transactions(ledger, picks))


def _figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, picks = _inputs(spark, tables_dir)
    return metrics.case_figures(selection.select_transactions(ledger, picks), picks)


def kpi_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _figures(spark, tables_dir).select("case_id", "txn_count")


def kpi_total_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _figures(spark, tables_dir).select("case_id", "total_amount")


def kpi_involved_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _figures(spark, tables_dir).select("case_id", "involved_accounts")


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.category_shares(shared_selection(spark, tables_dir, metrics.DIMENSIONS), ["case_id"])


def unmatched_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.unmatched_picks(*_inputs(spark, tables_dir))


# Labels and the summary table as the dashboard prints it.


def summary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = account_summary(spark, tables_dir)
    return summary.select(
        "case_id",
        "account",
        *[labels.summary_label(c, F.col(c)).alias(f"{c}_label") for c in SUMMARY_FIGURES],
    )


def _summary_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, picks = _inputs(spark, tables_dir)
    return accounts.account_summary(ledger, selection.select_transactions(ledger, picks), with_text=True)


def branch_map_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary_with_text(spark, tables_dir).select("case_id", "account", "sent_text", "received_text")


def summary_display(summary: DataFrame) -> DataFrame:
    """The summary table as displayed; summary must carry sent_text and received_text."""
    return summary.select(
        "case_id",
        "account",
        "name",
        "account_type",
        *[labels.summary_label(c, F.col(c)).alias(c) for c in SUMMARY_FIGURES],
        F.col("sent_text").alias("sent_by_branch"),
        F.col("received_text").alias("received_by_branch"),
    )


def account_summary_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_display(_summary_with_text(spark, tables_dir))


def transaction_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return details(case_selection(spark, tables_dir))


def details(sel: DataFrame) -> DataFrame:
    return sel.select(
        "case_id",
        "sel_ord",
        "txn_id",
        "sender_account",
        "sender_name",
        "receiver_account",
        "receiver_name",
        "amount",
        "ts",
        labels.type_label(F.col("txn_type")).alias("type_label"),
        labels.purpose_label(F.col("purpose")).alias("purpose_label"),
    )


# Daily balance candles and the timeline charts.


def _sender_side(all_candles: DataFrame, side: int) -> DataFrame:
    return all_candles.where(F.col("side") == side).drop("side")


def candles_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sender_side(candles.case_candles(case_selection(spark, tables_dir)), SENDER)


def candles_receiver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sender_side(candles.case_candles(case_selection(spark, tables_dir)), RECEIVER)


def candles_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.case_candles(case_selection(spark, tables_dir))


def candles_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.case_candles(case_selection(spark, tables_dir), by_time=True)


def timeline_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = shared_selection(spark, tables_dir, CANDLE_COLUMNS)
    return candles.timeline_accounts(sel, candles.case_candles(sel))


def timeline_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = shared_selection(spark, tables_dir, CANDLE_COLUMNS)
    charted = candles.timeline_accounts(sel, candles.case_candles(sel))
    return candles.timeline_titles(sel, charted)


def timeline_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = shared_selection(spark, tables_dir, CANDLE_COLUMNS)
    return candles.timeline_series(candles.timeline_accounts(sel, candles.case_candles(sel)))


def timeline_charts(sel: DataFrame) -> DataFrame:
    """The charted candles with their titles; they are dealt by account once, for all steps."""
    by_account = dealt(candles.case_candles(sel), "case_id", "account")
    charted = bucketed(candles.timeline_accounts(sel, by_account), "case_id", "account")
    titles = candles.timeline_titles(sel, charted)
    return candles.timeline_series(charted).join(titles, ["case_id", "account"], "left").select(
        "case_id", "side", "day", "account", "name", "txn_type", "series", "title", *candles.CANDLE_VALUES
    )


def case_timeline_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline_charts(shared_selection(spark, tables_dir, CANDLE_COLUMNS))


# Cash-flow diagram.


def flow_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.flow_nodes(case_selection(spark, tables_dir))


def flow_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = shared_selection(spark, tables_dir, FLOW_COLUMNS)
    return flows.flow_links(sel, flows.flow_nodes(sel))


def flow_links_aggregated(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = shared_selection(spark, tables_dir, FLOW_COLUMNS)
    return flows.flow_links_aggregated(sel, flows.flow_nodes(sel))


# Transaction map.


def geo_node_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.node_positions(case_selection(spark, tables_dir))


def geo_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_edges(case_selection(spark, tables_dir))


def geo_edges_summed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.geo_edges_summed(case_selection(spark, tables_dir))


def segments(sel: DataFrame) -> DataFrame:
    return geo.flow_segments(geo.geo_edges(sel), geo.node_positions(sel))


def geo_flow_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments(shared_selection(spark, tables_dir, GEO_COLUMNS))


def geo_role_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = shared_selection(spark, tables_dir, GEO_COLUMNS)
    return geo.role_markers(sel, geo.node_positions(sel))


def map_layers(sel: DataFrame) -> DataFrame:
    return geo.map_layers(segments(sel))


def geo_map_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_layers(shared_selection(spark, tables_dir, GEO_COLUMNS))


def edge_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_map_layers(spark, tables_dir).select("case_id", "sender_name", "receiver_name", "width")


def edge_arrowheads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_map_layers(spark, tables_dir).select("case_id", "sender_name", "receiver_name", "ring")


def edge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_map_layers(spark, tables_dir).select("case_id", "sender_name", "receiver_name", "label")


# Counterparty graph of each case.


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.name_nodes(case_selection(spark, tables_dir), ["case_id"])


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.name_edges(case_selection(spark, tables_dir), ["case_id"])


def graph_records(sel: DataFrame) -> DataFrame:
    return graph.export_records(
        graph.name_nodes(sel, ["case_id"]), graph.name_edges(sel, ["case_id"]), ["case_id"]
    )


def graph_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Viewer records of every case's graph, also written as JSON lines per case."""
    records = graph_records(shared_selection(spark, tables_dir, NAME_COLUMNS))
    path = out_path or work_path(spark, "graph_export")
    graph.write_export(records, path, ["case_id"])
    return spark.read.schema(records.schema).json(path).select(*records.columns)


def _picked_names(picks: DataFrame) -> DataFrame:
    return (
        selection.pick_sets(picks)
        .where(F.col("k") == selection.KINDS.index("name"))
        .select("case_id", F.col("value").alias("name"))
    )


def graph_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    picks = read_picks(spark, tables_dir)
    sel = shared_selection(spark, tables_dir, NAME_COLUMNS)
    nodes = graph.name_nodes(sel, ["case_id"])
    roots = _picked_names(picks).join(nodes, ["case_id", "name"], "left_semi")
    return graph.neighbourhood(
        graph.name_edges(sel, ["case_id"]), roots.withColumnRenamed("name", "root"), ["case_id"]
    )


def graph_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    picks = read_picks(spark, tables_dir)
    sel = shared_selection(spark, tables_dir, NAME_COLUMNS)
    given = _picked_names(picks).join(graph.name_nodes(sel, ["case_id"]), ["case_id", "name"], "left_semi")
    return graph.induced_subgraph(given, graph.name_edges(sel, ["case_id"]), ["case_id"])


# Estimates.


def approx_involved_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, picks = _inputs(spark, tables_dir)
    return approx.approx_involved_accounts(selection.select_transactions(ledger, picks), picks)
