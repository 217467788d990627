"""Workbook ingest on generated spreadsheets: versions, headers, cell kinds, rejects.

All parties and amounts in these workbooks are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.operators import workbook_rows as wr
from ledgerflow.schema import HEADERS
from xlsx_writer import workbook

H = list(HEADERS.values())


def row(txn_id, when, amount, s_acct="A1", r_acct="A2", s_bal=100.0, r_bal=50.0, **extra):
    values = {
        "ID": txn_id, "Date and Time": when, "Amount": amount, "Transaction Type": "Credit",
        "Purpose of Transaction": "Gift", "Sender Account": s_acct, "Sender Name": "Ana",
        "Sender Phone Number": "555-1", "Sender Account Type": "Savings", "Sender Account Branch": "40.0, -74.0",
        "Sender Current Account Balance": s_bal, "Receiver Account": r_acct, "Receiver Name": "Ben",
        "Receiver Phone Number": 5559000000003, "Receiver Account Type": "Checking",
        "Receiver Account Branch": "34.0, -118.0", "Receiver Current Account Balance": r_bal,
    }
    values.update(extra)
    return values


def sheet(records, headers=H):
    return [headers] + [[r.get(h) for h in headers] for r in records]


@pytest.fixture(scope="module")
def uploads(spark):
    reordered = list(reversed(H)) + ["Notes"]
    files = [
        # file_id, file_name, modified_at, content
        (1, "a.xlsx", dt.datetime(2024, 1, 1), workbook(sheet([row(1, 45292.5, 10.0)]))),
        (2, "a.xlsx", dt.datetime(2024, 2, 1), workbook(sheet([
            row(11, 45292.5, 12.345),
            row(12, "2024-03-04 05:06:07", 20.0),
            row(13, "2024-03-04", 30.0),
            row(14, 45292.0, "$12.00"),
            row(15, 45292.0, 5.0, s_bal="n/a"),
            row(16, "bad", "n/a"),
            {},
            row(17, None, None, **{"Sender Name": ("shared", "Shared Name")}),
        ]), second_sheet="Prepared by branch")),
        (3, "b.xlsx", dt.datetime(2024, 1, 5), workbook(sheet([row(21, 0.25, 1.0)]), date1904=True)),
        (4, "c.xlsx", dt.datetime(2024, 1, 5), workbook(sheet([row(31, 45292.5, 7.0, Notes="extra")], reordered))),
        (5, "d.xlsx", dt.datetime(2024, 1, 5), workbook(sheet([row(41, 45292.5, 7.0)]))[:200]),
        (6, "e.xlsx", dt.datetime(2024, 1, 5), workbook(sheet([row(51, 45292.5, 7.0)], H[:-1]))),
        (7, "f.xlsx", dt.datetime(2024, 1, 9), workbook(sheet([row(61, 45292.5, 7.0)]))),
        (8, "f.xlsx", dt.datetime(2024, 1, 9), workbook(sheet([row(71, 45292.5, 8.0)]))),
    ]
    df = spark.createDataFrame(
        [(i, n, m, len(c), c) for i, n, m, c in files],
        "file_id long, file_name string, modified_at timestamp_ntz, size_bytes long, content binary",
    )
    raw = wr.latest_raw(df)
    typed = wr.typed_rows(raw)
    return df, raw, typed


def test_latest_version_rows(uploads):
    _, _, typed = uploads
    got = {(r.file_id, r.sheet_row): r for r in wr.ingested(typed).collect()}
    assert set(got) == {(2, 2), (2, 3), (2, 9), (3, 2), (4, 2), (8, 2)}
    assert got[(2, 2)].amount == Decimal("12.35")
    assert got[(2, 2)].ts == dt.datetime(2024, 1, 1, 12, 0)
    assert got[(2, 3)].ts == dt.datetime(2024, 3, 4, 5, 6, 7)
    assert got[(2, 2)].receiver_phone == "5559000000003"
    assert got[(2, 2)].txn_id == 11 and got[(2, 2)].source_file == "a.xlsx"
    assert got[(2, 9)].sender_name == "Shared Name" and got[(2, 9)].ts is None and got[(2, 9)].amount is None
    assert got[(3, 2)].ts == dt.datetime(1904, 1, 1, 6, 0)
    assert got[(4, 2)].txn_id == 31 and got[(4, 2)].amount == Decimal("7.00")
    assert got[(8, 2)].txn_id == 71


def test_rejects(uploads):
    _, raw, typed = uploads
    got = {(r.file_id, r.sheet_row, r.reason) for r in wr.rejects(raw, typed).collect()}
    assert got == {
        (2, 4, "bad_time"), (2, 5, "bad_amount"), (2, 6, "bad_balance"), (2, 7, "bad_time"),
        (5, None, "unreadable_file"), (6, None, "missing_header"),
    }


def test_inventory(uploads):
    df, raw, typed = uploads
    got = {r.file_id: (r.status, r.data_rows, r.rejected_rows) for r in wr.inventory(df, raw, typed).collect()}
    assert got == {
        1: ("superseded", None, None), 2: ("loaded", 3, 4), 3: ("loaded", 1, 0), 4: ("loaded", 1, 0),
        5: ("unreadable", None, None), 6: ("unreadable", None, None), 7: ("superseded", None, None),
        8: ("loaded", 1, 0),
    }


def test_parsed_times(uploads):
    _, _, typed = uploads
    got = {(r.file_id, r.sheet_row): (r.raw_text, r.ok) for r in wr.parsed_times(typed).collect()}
    assert got[(2, 2)] == ("45292.5", True)
    assert got[(2, 4)] == ("2024-03-04", False)
    assert got[(2, 5)] == ("45292", True)
    assert got[(2, 9)] == (None, True)
