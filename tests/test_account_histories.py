"""Jobs on accounts' histories and surroundings, against plain SQL and plain searches."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

import hand_ledger
from ledgerflow.operators import closeness, communities, history, sessions
from ledgerflow.plans import graphs
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sources import TRANSFER_SCHEMA
from sql_check import diff, spark_rows
from table_sets import tables

SETS = ["sf0.001", "sf0.01"] + (["odd"] if os.path.isdir(tables("odd")) else [])


def test_balances_follow_the_clock(spark):
    """Of K1's made-up transfers, the second is the first of its day; the fourth starts a new day."""
    found = {tuple(r) for r in history.balance_breaks(hand_ledger.ledger(spark)).collect() if r.account == "K1"}
    assert found == {("K1", 1, 2, 1150, 1000), ("K1", 4, 3, 930, 2000)}


@pytest.fixture(scope="module")
def small_world():
    """Made-up transfers: two circles of accounts, a hub that pays many, and a far chain."""
    rng = random.Random(5)
    pairs = [(f"a{rng.randrange(12)}", f"a{rng.randrange(12)}") for _ in range(60)]
    pairs += [(f"b{rng.randrange(12)}", f"b{rng.randrange(12)}") for _ in range(60)]
    pairs += [("hub", f"{x}{i}") for x in "ab" for i in range(12)] + [("b3", "c0")] + [(f"c{i}", f"c{i + 1}") for i in range(9)]
    return pairs + [("alone", "alone"), ("x", "y"), ("x", None), (None, "a1")]


def test_closeness_matches_dense_solution(spark, small_world):
    rows = [(s, r, None, None, s and s.upper(), r and r.upper()) for s, r in small_world]
    roles = [f"{role}_{x} string" for x in ("account", "phone", "name") for role in ("sender", "receiver")]
    ledger = spark.createDataFrame(rows, ", ".join(roles))
    picks = [(1, "account", "a1"), (1, "name", "A1"), (1, "name", "ALONE"), (2, "account", "x"), (3, "account", "c9"), (3, "name", None), (4, "phone", "1")]
    found = defaultdict(dict)
    for row in closeness.case_risk_rank(ledger, spark.createDataFrame(picks, "case_id bigint, kind string, value string")).collect():
        assert row.account not in found[row.case_id]
        found[row.case_id][row.account] = row.score

    names = sorted({x for pair in small_world for x in pair if x})
    links = np.zeros((len(names), len(names)))
    for s, r in small_world:
        if s and r and s != r:
            links[names.index(s), names.index(r)] += 1
            links[names.index(r), names.index(s)] += 1
    for case, parties in {1: ["a1", "alone"], 2: ["x"], 3: ["c9"]}.items():
        jump = np.array([name in parties for name in names]) / len(parties)
        walk = np.array([0.15 * jump + 0.85 * row / row.sum() if row.sum() else jump for row in links])
        share = np.linalg.solve(np.vstack([(walk.T - np.eye(len(names)))[:-1], np.ones(len(names))]), np.eye(len(names))[-1])
        want = {name: s for name, s in zip(names, share) if s > 1e-12}
        assert found[case].keys() == want.keys()
        assert all(abs(found[case][name] - s) <= 0.01 * s for name, s in want.items())
        assert abs(sum(found[case].values()) - 1) < 1e-9
    assert set(found) == {1, 2, 3}


def test_walks_share_rows(spark, monkeypatch):
    """Three walks over one chain of ten accounts keep ten rows, not thirty."""
    sizes, keep = [], closeness.cut_lineage
    monkeypatch.setattr(closeness, "cut_lineage", lambda df: sizes.append(df.count() if any(c.startswith("now") for c in df.columns) else 0) or keep(df))
    rows = [(f"k{i}", f"k{i + 1}", None, None, None, None) for i in range(9)]
    roles = [f"{role}_{x} string" for x in ("account", "phone", "name") for role in ("sender", "receiver")]
    picks = spark.createDataFrame([(i, "account", f"k{i}") for i in (1, 2, 3)], "case_id bigint, kind string, value string")
    assert closeness.case_risk_rank(spark.createDataFrame(rows, ", ".join(roles)), picks).count() == 30
    assert max(sizes) == 10


def test_votes_stay_where_they_are(spark, monkeypatch):
    """The rounds of a graph with few names shuffle nothing; with many names the result is the same."""
    plans, keep = [], communities.cut_lineage
    monkeypatch.setattr(communities, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df))
    nodes = spark.createDataFrame([(f"n{i}",) for i in range(12)], "name string")
    edges = spark.createDataFrame([(f"n{i}", f"n{i + j}") for i in range(10) for j in (1, 2) if i % 5], "name_a string, name_b string")
    found = {tuple(r) for r in communities.name_communities(nodes, edges, 3).collect()}
    assert not any("Exchange hashpartitioning" in plan for plan in plans[-4:-1])
    monkeypatch.setattr(communities, "MOST_SHIPPED", 0)
    assert {tuple(r) for r in communities.name_communities(nodes, edges, 3).collect()} == found


def test_communities_match_plain_votes(spark, small_world):
    nodes = sorted({x for pair in small_world for x in pair if x})
    edges = sorted({tuple(sorted(pair)) for pair in small_world if all(pair)})
    near = {n: {b if a == n else a for a, b in edges if n in (a, b) and a != b} for n in nodes}
    label = {n: n for n in nodes}
    for _ in range(communities.ROUNDS):
        votes = {n: Counter() for n in nodes}
        for n in nodes:
            for voter in (near[n] | {n}) if near[n] else ():
                votes[n][label[voter]] += communities.VOTE // len(near[voter])
        label = {n: min(votes[n], key=lambda x: (-votes[n][x], x)) if votes[n] else n for n in nodes}
    sizes = Counter(label.values())
    found = communities.name_communities(spark.createDataFrame([(n,) for n in nodes], "name string"), spark.createDataFrame(edges, "name_a string, name_b string"))
    assert {tuple(r) for r in found.collect()} == {(n, c, sizes[c]) for n, c in label.items()}
    assert 2 < len(sizes) < len(nodes) and label["a1"] != label["b1"]


def test_communities_stay_within_components(spark):
    names, rings = graphs.name_communities(spark, tables("sf0.001")), graphs.name_graph_components(spark, tables("sf0.001"))
    assert names.count() == rings.count()
    both = names.join(rings.select("name", "component"), "name")
    assert both.groupBy("community").agg({"component": "approx_count_distinct"}).where("`approx_count_distinct(component)` > 1").count() == 0


def test_late_transfer_joins_sessions_once(spark, scratch):
    """Each made-up transfer arrives in a file of its own, and the stream is stopped after each."""
    start, landing, state = datetime(2024, 5, 1, 12), f"{scratch}/landing", f"{scratch}/state"

    def arrive(number, hours):
        row = {"row_ord": number, "ts": start + timedelta(hours=hours), "amount": Decimal(number), "sender_account": "s", "receiver_account": "s"}
        values = [tuple(row.get(name) for name in TRANSFER_SCHEMA.fieldNames())]
        spark.createDataFrame(values, TRANSFER_SCHEMA).coalesce(1).write.parquet(f"{landing}/{number}")
        table = jobs.stream_account_sessions(spark, f"{landing}/*", state)
        return sorted(((r.started - start).total_seconds() / 3600, (r.ended - start).total_seconds() / 3600, r.transfers, r.amount) for r in table.collect())

    assert arrive(1, 0) == [(0, 0, 1, 1)]
    assert arrive(2, 48) == [(0, 0, 1, 1), (48, 48, 1, 2)]
    assert arrive(3, 24) == [(0, 48, 3, 6)]
    assert arrive(4, -10) == [(-10, 48, 4, 10)]
    assert arrive(5, 72.5) == [(-10, 48, 4, 10), (72.5, 72.5, 1, 5)]
    again = jobs.stream_account_sessions(spark, f"{landing}/*", state)
    assert sum(spark_rows(again).values()) == 2
    assert sessions.GAP_HOURS == 24
