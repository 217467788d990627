"""Rules that derived tables cannot pin: bag order, row order versus time order, profile
preference, first position and last amount, arrowhead geometry."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import hand_ledger as H
from ledgerflow.operators import accounts, candles, flows, graph, metrics, selection
from ledgerflow.plans.cases import details


def D(x):
    return Decimal(str(x))


@pytest.fixture(scope="module")
def sel(spark):
    return selection.select_transactions(H.ledger(spark), H.picks(spark, H.STANDARD))


def test_bag_repeats_rows_in_stacking_order(sel):
    rows = [r.row_ord for r in sel.orderBy("sel_ord").collect()]
    assert rows == [1, 2, 3, 4, 5, 1, 2, 3, 6]


def test_headline_figures(spark, sel):
    fig = metrics.case_figures(sel, H.picks(spark, H.STANDARD)).collect()[0]
    assert (fig.txn_count, fig.total_amount, fig.involved_accounts) == (9, D("1450.00"), 4)
    dsel = selection.select_transactions_distinct(H.ledger(spark), H.picks(spark, H.STANDARD))
    dfig = metrics.case_figures(dsel, H.picks(spark, H.STANDARD)).collect()[0]
    assert (dfig.txn_count, dfig.total_amount, dfig.involved_accounts) == (6, D("1270.00"), 4)


def test_no_picks_no_rows(spark):
    empty = H.picks(spark, [(1, "name", None)])
    assert selection.select_transactions(H.ledger(spark), empty).count() == 0
    assert metrics.case_figures(selection.select_transactions(H.ledger(spark), empty), empty).count() == 0


def test_three_kinds_triple_rows(spark):
    sel3 = selection.select_transactions(
        H.ledger(spark), H.picks(spark, [(1, "name", "Ana"), (1, "phone", "P1"), (1, "account", "K1")])
    )
    counts = {r.row_ord: r["count"] for r in sel3.groupBy("row_ord").count().collect()}
    assert counts == {1: 3, 2: 3, 3: 3, 4: 3, 5: 3}


def test_type_shares(sel):
    shares = metrics.category_shares(sel, ["case_id"]).where("dimension = 'txn_type'").collect()
    assert {r.value: r.txn_count for r in shares} == {"Credit": 5, "Debit": 4}
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12


def test_candles_follow_selection_order_or_time(sel):
    got = {(r.side, r.account, str(r.day), r.txn_type): r for r in candles.case_candles(sel).collect()}
    k1 = got[(0, "K1", "2024-01-01", "Credit")]
    assert (k1.open, k1.high, k1.low, k1.close) == (D("1000.00"), D("1200.00"), D("900.00"), D("1150.00"))
    k2 = got[(1, "K2", "2024-01-01", "Credit")]
    assert (k2.open, k2.high, k2.low, k2.close) == (D("500.00"), D("600.00"), D("450.00"), D("500.00"))
    timed = {(r.side, r.account, str(r.day), r.txn_type): r for r in candles.case_candles(sel, by_time=True).collect()}
    t1 = timed[(0, "K1", "2024-01-01", "Credit")]
    assert (t1.open, t1.close) == (D("1200.00"), D("900.00"))


def test_timeline_keeps_sending_accounts(sel):
    all_candles = candles.case_candles(sel)
    assert all_candles.count() == 9
    charted = candles.timeline_accounts(sel, all_candles)
    assert charted.count() == 8
    assert charted.where("account = 'K3'").count() == 0


def test_null_balance_is_skipped_for_open(spark):
    sel1 = selection.select_transactions(H.ledger(spark, {1: {"sender_balance": None}}), H.picks(spark, H.STANDARD))
    k1 = candles.case_candles(sel1).where("side = 0 AND account = 'K1' AND txn_type = 'Credit'").collect()[0]
    assert k1.open == D("1200.00")


def test_null_type_or_time_gives_no_candle(spark):
    # K3 receives in rows 4 and 6 on the same day; without row 6 only row 4 remains.
    for change in ({"txn_type": None}, {"ts": None}):
        sel1 = selection.select_transactions(H.ledger(spark, {6: change}), H.picks(spark, H.STANDARD))
        rows = candles.case_candles(sel1).where("account = 'K3' AND side = 1").collect()
        assert len(rows) == 1
        assert (rows[0].open, rows[0].high, rows[0].close) == (D("0.00"), D("1000.00"), D("1000.00"))


def test_flow_nodes_and_links(sel):
    nodes = {r.name: r.node_index for r in flows.flow_nodes(sel).collect()}
    assert nodes == {"Ana": 0, "Ben": 1, "Cy": 2}
    assert flows.flow_links(sel, flows.flow_nodes(sel)).count() == 9


def test_graph_edges(sel):
    edges = {(r.name_a, r.name_b) for r in graph.name_edges(sel, ["case_id"]).collect()}
    assert edges == {("Ana", "Ana"), ("Ana", "Ben"), ("Ana", "Cy"), ("Ben", "Cy")}


def test_purpose_labels(spark, sel):
    got = {r.sel_ord: r.purpose_label for r in details(sel).collect()}
    assert got[1].startswith("💼 ") and got[3] == "💸 Purchase Refund"
    from ledgerflow.functions.labels import purpose_label

    row7 = H.ledger(spark).where("row_ord = 7").select(purpose_label(F.col("purpose")).alias("p")).collect()[0]
    assert row7.p == "rent payment"


EXPECTED_SUMMARY = {
    "K1": ("Ana", "Savings", "1150.00", "50.00", 2, 3, {"34.0, -118.0": "150.00", "43.0, -70.0": "1000.00"},
           {"30.0, -97.0": "20.00", "34.0, -118.0": "30.00"}),
    "K2": ("Ben", "Checking", "100.00", "150.00", 2, 2, {"40.0, -74.0": "30.00", "43.0, -70.0": "70.00"},
           {"40.0, -74.0": "150.00"}),
    "K3": ("Cy", "Business", "5.00", "1070.00", 2, 1, {"47.0, -122.0": "5.00"},
           {"34.0, -118.0": "70.00", "40.0, -74.0": "1000.00"}),
    "K4": ("Ana", "Checking", "20.00", "0.00", 0, 1, {"40.0, -74.0": "20.00"}, None),
}


def test_account_summary_uses_whole_ledger(spark, sel):
    got = {}
    for r in accounts.account_summary(H.ledger(spark), sel).collect():
        maps = [None if m is None else {k: str(v) for k, v in m.items()} for m in (r.sent_by_branch, r.received_by_branch)]
        got[r.account] = (r.name, r.account_type, str(r.total_sent), str(r.total_received),
                          r.count_received, r.count_sent, *maps)
    assert got == EXPECTED_SUMMARY


def test_profile_prefers_any_sender_row(spark):
    changed = H.ledger(spark, {4: {"receiver_name": "Cyrus"}})
    s = selection.select_transactions(changed, H.picks(spark, H.STANDARD))
    prof = {r.account: r.name for r in accounts.account_profile(changed, s).collect()}
    assert prof["K3"] == "Cy"


def test_null_account_is_unknown_with_zeros(spark):
    changed = H.ledger(spark, {6: {"receiver_account": None}})
    s = selection.select_transactions(changed, H.picks(spark, H.STANDARD))
    rows = [r for r in accounts.account_summary(changed, s).collect() if r.account is None]
    assert len(rows) == 1
    r = rows[0]
    assert (r.name, r.account_type, r.total_sent, r.count_sent, r.sent_by_branch) == ("Unknown", "Unknown", D("0.00"), 0, None)


def test_null_branches_give_empty_map(spark):
    nulls = {r: {"receiver_branch": None} for r in (1, 2, 4)}
    changed = H.ledger(spark, nulls)
    s = selection.select_transactions(changed, H.picks(spark, H.STANDARD))
    k1 = [r for r in accounts.account_summary(changed, s).collect() if r.account == "K1"][0]
    assert k1.sent_by_branch == {}


def test_other_types_chart_no_series(spark):
    # Row 7 (a Reversal) gives candles but no chart series.
    sel7 = selection.select_transactions(H.ledger(spark), H.picks(spark, [(1, "account", "K5")]))
    all_candles = candles.case_candles(sel7)
    assert all_candles.where("txn_type = 'Reversal'").count() > 0
    series = candles.timeline_series(candles.timeline_accounts(sel7, all_candles))
    assert series.where("txn_type = 'Reversal'").count() == 0
    assert {r.series for r in series.collect()} == {"Sent Transactions"}
