"""Plan shape (no cartesian products, no row-at-a-time Python, pruned scans) and
invariants that must hold whatever the partitioning."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from table_sets import tables
from ledgerflow.operators import accounts, approx, metrics, selection
from ledgerflow.plans import cases, graphs, ledger_reports
from ledgerflow.sources.tables import read_ledger, read_picks
from sql_check import spark_rows

PLANNED = [
    cases.select_transactions, cases.account_summary, cases.category_distribution, cases.candles_all,
    cases.flow_links, cases.geo_map_layers, cases.graph_neighbourhood, cases.transaction_details,
    ledger_reports.ledger_account_summary, ledger_reports.ledger_daily_candles, ledger_reports.ledger_quality_report,
    graphs.ledger_neighbourhood, graphs.graph_filter_by_edge,
]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_no_cartesian_or_python_rows(spark, job):
    plan = _plan(job(spark, tables("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow"):
        assert bad not in plan


def test_python_runs_only_in_the_workbook_reader(spark):
    from ledgerflow.operators import workbook_rows
    from ledgerflow.sources.tables import read_workbooks

    raw = workbook_rows.latest_raw(read_workbooks(spark, tables("sf0.001")))
    plan = _plan(raw)
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan
    # typing and rejection after the reader are plain Spark expressions
    typed = _plan(workbook_rows.typed_rows(raw))
    assert typed.count("MapInArrow") == 1 and "BatchEvalPython" not in typed


def test_selection_reads_only_party_columns(spark):
    df = cases.select_transactions(spark, tables("sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "transfers.parquet" in line]
    assert scans and all("purpose" not in s and "sender_balance" not in s for s in scans)


def test_results_do_not_depend_on_partitioning(spark):
    ledger = read_ledger(spark, tables("sf0.001"))
    picks = read_picks(spark, tables("sf0.001"))
    one = accounts.account_summary(ledger, selection.select_transactions(ledger, picks))
    shuffled = ledger.repartition(7, "sender_name")
    two = accounts.account_summary(shuffled, selection.select_transactions(shuffled, picks))
    assert spark_rows(one) == spark_rows(two)


def test_shares_sum_to_counts(spark):
    ledger = read_ledger(spark, tables("sf0.01"))
    picks = read_picks(spark, tables("sf0.01"))
    sel = selection.select_transactions(ledger, picks)
    figures = {r.case_id: r for r in metrics.case_figures(sel, picks).collect()}
    sums = metrics.category_shares(sel, ["case_id"]).groupBy("case_id", "dimension").agg(
        F.sum("txn_count").alias("n"), F.sum("share").alias("s")
    )
    for r in sums.collect():
        assert r.n == figures[r.case_id].txn_count
        assert abs(r.s - 1.0) < 1e-9
    summary_rows = {r.case_id: r["count"] for r in accounts.account_summary(ledger, sel).groupBy("case_id").count().collect()}
    for case_id, fig in figures.items():
        assert summary_rows.get(case_id, 0) == fig.involved_accounts


def test_ledger_sent_equals_received(spark):
    ledger = read_ledger(spark, tables("sf0.01"))
    totals = accounts.account_totals(accounts.ledger_legs(ledger)).agg(
        F.sum("total_sent").alias("s"), F.sum("total_received").alias("r")
    ).first()
    gaps = ledger.agg(
        F.coalesce(F.sum(F.when(F.col("sender_account").isNull(), F.col("amount"))), F.lit(0)).alias("ns"),
        F.coalesce(F.sum(F.when(F.col("receiver_account").isNull(), F.col("amount"))), F.lit(0)).alias("nr"),
    ).first()
    assert totals.s + gaps.ns == totals.r + gaps.nr


def test_pick_lists_are_sorted_by_code_point(spark):
    rows = ledger_reports.distinct_names(spark, tables("sf0.01")).orderBy("position").collect()
    names = [r.name for r in rows]
    assert [r.position for r in rows] == list(range(len(rows)))
    assert names == sorted(names, key=lambda s: [ord(c) for c in s])


def test_approx_involved_accounts_within_bounds(spark):
    ledger = read_ledger(spark, tables("sf0.01"))
    picks = read_picks(spark, tables("sf0.01"))
    sel = selection.select_transactions(ledger, picks)
    exact = {r.case_id: r.involved_accounts for r in metrics.case_figures(sel, picks).collect()}
    for r in approx.approx_involved_accounts(sel, picks).collect():
        e = exact[r.case_id]
        assert abs(r.approx_accounts - e) <= (1 if e < 20 else 0.05 * e)


def test_approx_category_shares_bounds(spark):
    ledger = read_ledger(spark, tables("sf0.01"))
    exact = {(r.dimension, r.value): r.share for r in metrics.category_shares(ledger, []).collect()}
    got = {(r.dimension, r.value): r.approx_share for r in approx.approx_category_shares(ledger).collect()}
    assert {key for key, share in exact.items() if share >= 0.01} <= set(got)
    for key, est in got.items():
        assert exact[key] >= 0.008 and abs(est - exact[key]) <= 0.002


def _aggregate_lines(plan: str, first_key: str) -> list[str]:
    return [line.strip() for line in plan.splitlines() if "Aggregate" in line and f"keys=[{first_key}" in line.replace("key=[", "keys=[")]


def test_ledger_sized_levels_are_hash_aggregates(spark):
    # The account rollup's first level groups all legs: it must stay a hash aggregate.
    plan = _plan(ledger_reports.ledger_account_summary(spark, tables("sf0.001")))
    fine = [line for line in _aggregate_lines(plan, "account") if "account_type" in line.split("functions")[0]]
    assert fine and all(line.lstrip("+- ").startswith("HashAggregate") for line in fine)
    # Selection-order candles aggregate cents with long orderings: hash aggregates too.
    candle_plan = _plan(cases.candles_all(spark, tables("sf0.001")))
    candle_aggs = [line for line in candle_plan.splitlines() if "Aggregate" in line and "min_by" in line]
    assert candle_aggs and all("HashAggregate" in line for line in candle_aggs)
