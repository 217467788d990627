"""The clean ledger, the risk report, chains between parties and similar names.

All parties in the made-up ledgers are invented for the tests.
"""

import os
import random
import re
from collections import Counter

import pytest

from pyspark.sql import functions as F
from ledgerflow.operators import connections, parties, screening
from sql_check import diff
from test_investigations import ledger_of, random_moves

NAMED = "row_ord bigint, sender_name string, receiver_name string"


def test_connections_match_plain_search(spark):
    moves = random_moves(160, 25, 0.05, days=20)
    picks = [(1, "account", f"A{i}") for i in (1, 2, 3, 4, 4)] + [(2, "account", "A0"), (2, "account", "A5"), (2, "name", None), (3, "account", "A7")]
    usable = {m[0]: m for m in moves if m[1] and m[2] > 0 and m[3] and m[4]}
    want = {}
    for case in (1, 2, 3):
        picked = {value for c, _, value in picks if c == case and value}
        picked &= {account for m in moves for account in m[3:]}
        for start in picked:
            # When money can be at each account after so many transfers.
            first = {start: None}
            for hop in range(1, len(usable)):
                after = dict(first)
                for _, ts, _, sender, receiver in usable.values():
                    if sender in first and (first[sender] is None or ts > first[sender]) and receiver != start:
                        after[receiver] = min(ts, after.get(receiver, ts))
                want |= {(case, start, end): hop for end in after.keys() - first.keys() if end in picked}
                if after == first:
                    break
                first = after
    found = connections.case_connections(
        ledger_of(spark, moves), spark.createDataFrame(picks, "case_id bigint, kind string, value string")
    ).collect()
    assert {tuple(r)[:3]: r.hops for r in found} == want and len(found) == len(want) and max(want.values()) > 2
    for r in found:
        chain = [usable[i] for i in r.path]
        assert len(chain) == r.hops and chain[0][3] == r.from_account and chain[-1][4] == r.to_account
        assert all(a[4] == b[3] and a[1] < b[1] for a, b in zip(chain, chain[1:]))


def test_connections_ship_nothing_but_picks(spark, monkeypatch):
    """The accounts that money reaches grow with the ledger, so they must not be gathered for every task."""
    shipped = []
    monkeypatch.setattr(F, "broadcast", lambda df: shipped.append(df.count()) or df)
    picks = spark.createDataFrame([(1, "account", "A1"), (1, "account", "A2")], "case_id bigint, kind string, value string")
    assert connections.case_connections(ledger_of(spark, random_moves(500, 15, 0.05, days=12)), picks).count() == 2
    assert max(shipped) <= 2


def test_connections_without_picks(spark):
    none = spark.createDataFrame([], "case_id bigint, kind string, value string")
    assert connections.case_connections(ledger_of(spark, random_moves(20, 5, 0.1)), none).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def compared(names, picks):
    """Every pick against every name."""
    counts = Counter(name for pair in names for name in set(pair) if name is not None)
    forms = {name: screening.composed_name(name) for name in counts}
    want = set()
    for case, picked in set(picks):
        form = screening.composed_name(picked or "")
        for name, n in counts.items():
            if form and forms[name] and name != picked and abs(len(form) - len(forms[name])) <= 2 and edits(form, forms[name]) <= 2:
                want.add((case, picked, name, edits(form, forms[name]), n))
    return want


def test_similar_names_match_all_comparisons(spark):
    rng = random.Random(8)

    def name():
        return None if rng.random() < 0.05 else "".join(rng.choice("abÉé́ß ") for _ in range(rng.randrange(9)))

    names = [(name(), name()) for _ in range(300)]
    picks = [(rng.randrange(3), name()) for _ in range(25)]
    ledger = spark.createDataFrame([(i, *pair) for i, pair in enumerate(names)], NAMED)
    given = spark.createDataFrame([(c, "name", p) for c, p in picks] * 2 + [(1, "phone", "ab")], "case_id bigint, kind string, value string")
    found = [tuple(r) for r in screening.similar_names(ledger, given).collect()]
    assert set(found) == compared(names, picks) and len(found) == len(set(found)) > 100
