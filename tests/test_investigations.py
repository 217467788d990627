"""Tracing jobs against plain SQL, and against plain searches over small made-up ledgers."""

import os
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerflow.operators import parties
from sql_check import diff
from table_sets import tables

SETS = ["sf0.001", "sf0.01"] + (["odd"] if os.path.isdir(tables("odd")) else [])
START = datetime(2024, 3, 1)
PARTY_SCHEMA = ", ".join(f"{role}_{x} string" for role in ("sender", "receiver") for x in ("account", "name", "phone"))


def random_moves(n: int, accounts: int, hub_share: float, days: int = 30) -> list[tuple]:
    """Made-up transfers among few accounts, many of them with account 0, some at equal times."""
    rng = random.Random(n)

    def account():
        return None if rng.random() < 0.03 else "A0" if rng.random() < hub_share else f"A{rng.randrange(accounts)}"

    return [
        (i, rng.choice([None] + 30 * [START + timedelta(hours=rng.randrange(24 * days))]), Decimal(rng.choice([0, -5, 7, 8, 9])),
         account(), account())
        for i in range(n)
    ]


def ledger_of(spark, moves):
    table = spark.createDataFrame(
        moves, "row_ord bigint, ts timestamp_ntz, amount decimal(18,2), sender_account string, receiver_account string"
    )
    missing = {f"{role}_{x}": F.lit(None).cast("string") for role in ("sender", "receiver") for x in ("name", "phone")}
    return table.withColumns(missing)


def test_parties_match_plain_merging(spark, scratch):
    """Made-up people, with their names in several spellings."""
    rng = random.Random(3)
    names = ["Zoë Straße", "ΟΔΥΣΣΕΥΣ", "Ana Ruiz", "Ben", None, " "]
    spell = [str.upper, str.lower, lambda s: f" {s} ", lambda s: unicodedata.normalize("NFD", s), str]

    def side():
        name = rng.choice(names)
        return (
            rng.choice([f"K{rng.randrange(40)}", f"K{rng.randrange(40)} ", "", None]), name and rng.choice(spell)(name),
            rng.choice(["555-1", "5551", "555-2", "+555 3", "555-4", "555-5", "555-6", "n/a", None]),
        )

    rows = [side() + side() for _ in range(60)]
    root, known, spellings = {}, {}, defaultdict(Counter)
    legs = [leg for row in rows for leg in (row[:3], row[3:]) if (leg[0] or "").strip()]
    for account, _, _ in legs:
        root.setdefault(account.strip(), account.strip())
    for account, name, phone in legs:
        folded, digits = parties.folded_name(name or ""), "".join(c for c in phone or "" if c.isdigit())
        if folded and digits:
            a, b = root[account.strip()], root[known.setdefault((folded, digits), account.strip())]
            root = {k: min(a, b) if v in (a, b) else v for k, v in root.items()}
    for account, name, _ in legs:
        if name is not None:
            spellings[root[account.strip()]][name] += 1
    want = {
        (k, v, min(spellings[v], key=lambda s: (-spellings[v][s], s), default=None)) for k, v in root.items()
    }
    ledger = spark.createDataFrame(rows, PARTY_SCHEMA)
    found = parties.resolve_parties(ledger)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert 3 < len({v for _, v, _ in want}) < len(want)

    party = {k: v for k, v, _ in want}
    marked = parties.with_parties(ledger, found).collect()
    assert len(marked) == len(rows)
    assert all(r.sender_party == party.get((r.sender_account or "").strip()) for r in marked)
