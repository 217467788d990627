"""The plans taken for large inputs give the same results: no broadcasts at all, and
adaptive skew splitting forced on every join."""

import pytest

from table_sets import tables
from ledgerflow import session
from ledgerflow.plans import case_sql, cases, graph_sql, graphs
from sql_check import diff, duck

JOBS = [
    ("select_transactions", cases.select_transactions, case_sql.SELECT_TRANSACTIONS),
    ("account_summary", cases.account_summary, case_sql.ACCOUNT_SUMMARY),
    ("flow_links", cases.flow_links, case_sql.FLOW_LINKS),
    ("geo_map_layers", cases.geo_map_layers, case_sql.GEO_MAP_LAYERS),
    ("graph_neighbourhood", cases.graph_neighbourhood, case_sql.GRAPH_NEIGHBOURHOOD),
    ("ledger_neighbourhood", graphs.ledger_neighbourhood, graph_sql.LEDGER_NEIGHBOURHOOD),
    ("unmatched_picks", cases.unmatched_picks, case_sql.UNMATCHED_PICKS),
]

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture
def large_input_plans(spark, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", 0)
    saved = {k: spark.conf.get(k, None) for k in LARGE_INPUT_CONF}
    for k, v in LARGE_INPUT_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_large_input_plans_match(spark, large_input_plans, name, job, sql):
    folder = tables("sf0.01")
    problem = diff(job(spark, folder), duck(folder), sql)
    assert problem is None, f"{name}: {problem}"


def test_selection_falls_back_to_shuffle_joins(spark, large_input_plans):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cases.select_transactions(spark, tables("sf0.001")).explain()
    plan = out.getvalue()
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
