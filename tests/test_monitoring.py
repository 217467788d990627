"""Account monitoring on a small ledger made up for the test."""

from datetime import date, datetime
from decimal import Decimal

from ledgerflow.functions import xlsx
from ledgerflow.operators import monitoring

ROWS = [
    ("a", "b", "10", "2024-01-01"), ("a", "b", "30", "2024-01-11"), ("a", "c", "30", "2024-01-11"), ("a", "a", "40", "2024-01-11"),
    ("a", None, "100", "2024-03-11"), ("b", "c", "-5", "2024-01-01"), ("d", "e", None, None),
]


def _ledger(spark):
    rows = [(s, r, a and Decimal(a), d and datetime.fromisoformat(d)) for s, r, a, d in ROWS]
    return spark.createDataFrame(rows, "sender_account string, receiver_account string, amount decimal(18,2), ts timestamp_ntz")


def test_velocity_alerts(spark):
    found = {(r.account, r.day): r for r in monitoring.velocity_alerts(_ledger(spark)).collect()}
    burst = found["a", date(2024, 1, 11)]
    assert (burst.transfers, burst.amount, burst.mean_transfers, burst.mean_amount, burst.burst) == (3, 100, 0.1, 1.0, True)
    first, late = found["a", date(2024, 1, 1)], found["a", date(2024, 3, 11)]
    assert (first.mean_transfers, first.burst) == (None, False)
    assert (late.mean_transfers, late.burst) == (0.0, False)
    assert found["b", date(2024, 1, 1)].amount == 5 and len(found) == 7


def test_counterparty_concentration(spark):
    found = {r.account: r for r in monitoring.counterparty_concentration(_ledger(spark)).collect()}
    assert set(found) == {"a"}
    row = found["a"]
    assert (row.total_sent, row.counterparties, row.top_accounts) == (210, 3, ["a", "b", "c"])
    assert (row.top1_share, row.top5_share) == (40 / 210, 110 / 210)


def test_numbers_keep_plain_decimals_and_phonetic_text_is_left_out():
    assert [xlsx.number_text(x) for x in ("1e-05", "45292.0", "0.5", "1e20")] == ["0.00001", "45292", "0.5", "100000000000000000000"]
    cell = xlsx.ET.fromstring(f'<si xmlns="{xlsx.MAIN[1:-1]}"><t>AB</t><rPh><t>phon</t></rPh></si>')
    assert xlsx._text_of(cell) == "AB"
