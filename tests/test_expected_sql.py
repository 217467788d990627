"""Every exact job equals its expected-result SQL, run in DuckDB over the same tables."""

import os

import pytest

from table_sets import tables
from ledgerflow.plans import case_sql, cases, dashboard, graph_sql, graphs, ledger_reports, ledger_sql, stream_jobs
from sql_check import diff, duck

JOBS = [
    ("ledger_load", ledger_reports.ledger_load, ledger_sql.LEDGER_LOAD),
    ("select_transactions", cases.select_transactions, case_sql.SELECT_TRANSACTIONS),
    ("select_transactions_distinct", cases.select_transactions_distinct, case_sql.SELECT_TRANSACTIONS_DISTINCT),
    ("filter_by_name", cases.filter_by_name, case_sql.FILTER_BY_NAME),
    ("filter_by_phone", cases.filter_by_phone, case_sql.FILTER_BY_PHONE),
    ("filter_by_account", cases.filter_by_account, case_sql.FILTER_BY_ACCOUNT),
    ("involved_accounts", cases.involved_accounts, case_sql.INVOLVED_ACCOUNTS),
    ("case_overlap", cases.case_overlap, case_sql.CASE_OVERLAP),
    ("unmatched_picks", cases.unmatched_picks, case_sql.UNMATCHED_PICKS),
    ("account_legs", ledger_reports.account_legs, ledger_sql.ACCOUNT_LEGS),
    ("account_profile", cases.account_profile, case_sql.ACCOUNT_PROFILE),
    ("account_totals", ledger_reports.account_totals, ledger_sql.ACCOUNT_TOTALS),
    ("branch_totals_sent", ledger_reports.branch_totals_sent, ledger_sql.BRANCH_TOTALS_SENT),
    ("branch_totals_received", ledger_reports.branch_totals_received, ledger_sql.BRANCH_TOTALS_RECEIVED),
    ("account_summary", cases.account_summary, case_sql.ACCOUNT_SUMMARY),
    ("ledger_account_summary", ledger_reports.ledger_account_summary, case_sql.LEDGER_ACCOUNT_SUMMARY),
    ("kpi_transaction_count", cases.kpi_transaction_count, case_sql.KPI_TRANSACTION_COUNT),
    ("kpi_total_amount", cases.kpi_total_amount, case_sql.KPI_TOTAL_AMOUNT),
    ("kpi_involved_accounts", cases.kpi_involved_accounts, case_sql.KPI_INVOLVED_ACCOUNTS),
    ("category_distribution", cases.category_distribution, case_sql.CATEGORY_DISTRIBUTION),
    ("ledger_category_shares", ledger_reports.ledger_category_shares, ledger_sql.LEDGER_CATEGORY_SHARES),
    ("summary_labels", cases.summary_labels, case_sql.SUMMARY_LABELS),
    ("branch_map_text", cases.branch_map_text, case_sql.BRANCH_MAP_TEXT),
    ("account_summary_display", cases.account_summary_display, case_sql.ACCOUNT_SUMMARY_DISPLAY),
    ("transaction_details", cases.transaction_details, case_sql.TRANSACTION_DETAILS),
    ("type_labels", ledger_reports.type_labels, ledger_sql.TYPE_LABELS),
    ("purpose_labels", ledger_reports.purpose_labels, ledger_sql.PURPOSE_LABELS),
    ("day_bucket", ledger_reports.day_bucket, ledger_sql.DAY_BUCKET),
    ("balances_after", ledger_reports.balances_after, ledger_sql.BALANCES_AFTER),
    ("candles_sender", cases.candles_sender, case_sql.CANDLES_SENDER),
    ("candles_receiver", cases.candles_receiver, case_sql.CANDLES_RECEIVER),
    ("candles_all", cases.candles_all, case_sql.CANDLES_ALL),
    ("candles_by_time", cases.candles_by_time, case_sql.CANDLES_BY_TIME),
    ("timeline_accounts", cases.timeline_accounts, case_sql.TIMELINE_ACCOUNTS),
    ("timeline_titles", cases.timeline_titles, case_sql.TIMELINE_TITLES),
    ("timeline_series", cases.timeline_series, case_sql.TIMELINE_SERIES),
    ("case_timeline_charts", cases.case_timeline_charts, case_sql.CASE_TIMELINE_CHARTS),
    ("ledger_daily_candles", ledger_reports.ledger_daily_candles, ledger_sql.LEDGER_DAILY_CANDLES),
    ("flow_nodes", cases.flow_nodes, case_sql.FLOW_NODES),
    ("flow_links", cases.flow_links, case_sql.FLOW_LINKS),
    ("flow_links_aggregated", cases.flow_links_aggregated, case_sql.FLOW_LINKS_AGGREGATED),
    ("branch_coordinates", ledger_reports.branch_coordinates, ledger_sql.BRANCH_COORDINATES),
    ("geo_node_positions", cases.geo_node_positions, case_sql.GEO_NODE_POSITIONS),
    ("geo_edges", cases.geo_edges, case_sql.GEO_EDGES),
    ("geo_edges_summed", cases.geo_edges_summed, case_sql.GEO_EDGES_SUMMED),
    ("geo_flow_segments", cases.geo_flow_segments, case_sql.GEO_FLOW_SEGMENTS),
    ("geo_role_markers", cases.geo_role_markers, case_sql.GEO_ROLE_MARKERS),
    ("edge_widths", cases.edge_widths, case_sql.EDGE_WIDTHS),
    ("edge_arrowheads", cases.edge_arrowheads, case_sql.EDGE_ARROWHEADS),
    ("edge_labels", cases.edge_labels, case_sql.EDGE_LABELS),
    ("geo_map_layers", cases.geo_map_layers, case_sql.GEO_MAP_LAYERS),
    ("graph_nodes", cases.graph_nodes, case_sql.GRAPH_NODES),
    ("graph_edges", cases.graph_edges, case_sql.GRAPH_EDGES),
    ("graph_export", cases.graph_export, case_sql.GRAPH_EXPORT),
    ("graph_neighbourhood", cases.graph_neighbourhood, case_sql.GRAPH_NEIGHBOURHOOD),
    ("graph_subgraph", cases.graph_subgraph, case_sql.GRAPH_SUBGRAPH),
    ("ledger_name_graph", graphs.ledger_name_graph, graph_sql.LEDGER_NAME_GRAPH),
    ("ledger_neighbourhood", graphs.ledger_neighbourhood, graph_sql.LEDGER_NEIGHBOURHOOD),
    ("graph_filter_by_node", graphs.graph_filter_by_node, graph_sql.GRAPH_FILTER_BY_NODE),
    ("graph_filter_by_edge", graphs.graph_filter_by_edge, graph_sql.GRAPH_FILTER_BY_EDGE),
    ("distinct_names", ledger_reports.distinct_names, ledger_sql.DISTINCT_NAMES),
    ("distinct_phones", ledger_reports.distinct_phones, ledger_sql.DISTINCT_PHONES),
    ("distinct_accounts", ledger_reports.distinct_accounts, ledger_sql.DISTINCT_ACCOUNTS),
    ("ledger_quality_report", ledger_reports.ledger_quality_report, ledger_sql.LEDGER_QUALITY_REPORT),
    ("duplicate_transfers", ledger_reports.duplicate_transfers, ledger_sql.DUPLICATE_TRANSFERS),
    ("stream_account_totals", stream_jobs.stream_account_totals, ledger_sql.ACCOUNT_TOTALS),
    ("stream_kpi_totals", stream_jobs.stream_kpi_totals, case_sql.CASE_FIGURES),
    ("stream_daily_candles", stream_jobs.stream_daily_candles, ledger_sql.ARRIVAL_DAILY_CANDLES),
    ("case_dashboard", dashboard.case_dashboard, case_sql.CASE_FIGURES),
]

# The dirty copy of the tables (nulls, repeated rows and keys) is checked for the jobs
# most sensitive to them; the smallest clean set is checked for all.
ODD_JOBS = {
    "case_overlap",
    "select_transactions", "involved_accounts", "account_summary", "ledger_account_summary",
    "category_distribution", "candles_all", "candles_by_time", "timeline_titles", "flow_links",
    "geo_map_layers", "graph_neighbourhood", "ledger_quality_report", "duplicate_transfers",
    "distinct_names", "branch_coordinates", "unmatched_picks", "ledger_daily_candles",
}

_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_expected_sql(spark, name, job, sql):
    folder = tables("sf0.001")
    problem = diff(job(spark, folder), _con(folder), sql)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name,job,sql", [j for j in JOBS if j[0] in ODD_JOBS], ids=sorted(ODD_JOBS, key=[j[0] for j in JOBS].index))
def test_matches_expected_sql_on_dirty_tables(spark, name, job, sql):
    folder = tables("odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty table set")
    problem = diff(job(spark, folder), _con(folder), sql)
    assert problem is None, f"{name}: {problem}"
