"""A hand-made eight-row ledger whose expected results are worked out by hand.

All parties, accounts and amounts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from ledgerflow.schema import LEDGER_SCHEMA

ACCOUNTS = {
    "K1": ("Ana", "P1", "Savings", "40.0, -74.0"),
    "K2": ("Ben", "P2", "Checking", "34.0, -118.0"),
    "K3": ("Cy", "P3", "Business", "43.0, -70.0"),
    "K4": ("Ana", "P4", "Checking", "30.0, -97.0"),
    "K5": ("Dee", "P5", "Savings", "47.0, -122.0"),
    "K6": ("Eli", "P6", "Savings", "47.0, -122.0"),
}

TRANSFERS = [
    (1, "2024-01-01 15:00:00", "K1", "K2", 100, 1000, 500, "Credit", "Salary Payment"),
    (2, "2024-01-01 09:00:00", "K1", "K2", 50, 1200, 450, "Credit", "Gift"),
    (3, "2024-01-01 18:00:00", "K2", "K1", 30, 600, 900, "Debit", "Purchase Refund"),
    (4, "2024-01-02 00:00:00", "K1", "K3", 1000, 2000, 0, "Debit", "Transfer"),
    (5, "2024-01-02 10:00:00", "K4", "K1", 20, 300, 1000, "Credit", "Transfer"),
    (6, "2024-01-02 11:00:00", "K2", "K3", 70, 570, 1000, "Debit", "Purchase"),
    (7, "2024-01-03 12:00:00", "K3", "K5", 5, 1070, 10, "Reversal", "rent payment"),
    (8, "2024-01-03 13:00:00", "K5", "K6", 8, 15, 0, "Credit", "Payment"),
]


def _money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def ledger_rows(overrides=None):
    """Ledger rows as tuples in schema order; overrides maps row_ord to column values."""
    rows = []
    for r, ts, s, t, amount, sbal, rbal, kind, purpose in TRANSFERS:
        sn, sp, st, sb = ACCOUNTS[s]
        rn, rp, rt, rb = ACCOUNTS[t]
        row = {
            "row_ord": r, "txn_id": r, "ts": dt.datetime.fromisoformat(ts), "amount": _money(amount),
            "txn_type": kind, "purpose": purpose,
            "sender_account": s, "sender_name": sn, "sender_phone": sp, "sender_account_type": st,
            "sender_branch": sb, "sender_balance": _money(sbal),
            "receiver_account": t, "receiver_name": rn, "receiver_phone": rp, "receiver_account_type": rt,
            "receiver_branch": rb, "receiver_balance": _money(rbal),
        }
        for col, value in (overrides or {}).get(r, {}).items():
            row[col] = _money(value) if col in ("amount", "sender_balance", "receiver_balance") else value
        rows.append(tuple(row[f.name] for f in LEDGER_SCHEMA.fields))
    return rows


def ledger(spark, overrides=None):
    return spark.createDataFrame(ledger_rows(overrides), LEDGER_SCHEMA)


def picks(spark, items):
    """Case picks from (case_id, kind, value) triples."""
    rows = [(i + 1, c, k, v, dt.datetime(2025, 1, 1)) for i, (c, k, v) in enumerate(items)]
    return spark.createDataFrame(rows, "pick_id long, case_id long, kind string, value string, added_at timestamp_ntz")


STANDARD = [(1, "name", "Ana"), (1, "account", "K2")]
