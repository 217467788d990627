"""The dashboard job writes every view per case and returns the headline figures."""

import os

from pyspark.sql import functions as F

from table_sets import tables
from ledgerflow.operators import accounts, metrics, selection
from ledgerflow.plans import dashboard
from ledgerflow.sources.tables import read_ledger, read_picks
from sql_check import spark_rows

VIEWS = ["category_shares", "account_summaries", "timeline_candles", "flow_nodes", "flow_links", "map_layers", "graph_export"]


def test_dashboard_writes_views_per_case(spark, scratch):
    folder = tables("sf0.001")
    out = os.path.join(scratch, "dashboard")
    figures = dashboard.run_case_dashboard(spark, folder, out)
    ledger, picks = read_ledger(spark, folder), read_picks(spark, folder)
    expected = metrics.case_figures(selection.select_transactions(ledger, picks), picks)
    assert spark_rows(figures) == spark_rows(expected)
    busy = {r.case_id for r in expected.where("txn_count > 0").collect()}
    for view in VIEWS:
        cases_written = {int(d.split("=")[1]) for d in os.listdir(os.path.join(out, view)) if d.startswith("case_id=")}
        assert cases_written and cases_written <= busy
    shares = spark.read.parquet(os.path.join(out, "category_shares"))
    assert shares.count() == metrics.category_shares(selection.select_transactions(ledger, picks), ["case_id"]).count()
    records = spark.read.json(os.path.join(out, "graph_export"))
    assert set(records.columns) >= {"item", "id", "label", "src", "dst", "width"}


def test_account_figures_are_moved_twice_only(spark):
    legs = accounts.ledger_legs(read_ledger(spark, tables("sf0.001")))
    plan = accounts.summary_from_legs(legs, with_text=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_an_accounts_texts_stay_where_they_are(spark, scratch):
    folder = tables("sf0.001")
    out = os.path.join(scratch, "dashboard")
    dashboard.run_case_dashboard(spark, folder, out)
    written = spark.read.parquet(os.path.join(out, "account_summaries"))
    places = written.select("account", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).distinct()
    assert places.groupBy("account").count().where("count > 1").count() == 0
    assert places.select("task").distinct().count() > 1
