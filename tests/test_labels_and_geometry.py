"""Column functions on small made-up rows, including malformed and null inputs."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions import labels


def test_type_labels(spark):
    df = spark.createDataFrame([("Debit",), ("Credit",), ("credit",), ("Debit ",), ("Reversal",), (None,)], "t string")
    got = [r[0] for r in df.select(labels.type_label(F.col("t"))).collect()]
    assert got == ["🔴 Debit", "🟢 Credit", "credit", "Debit ", "Reversal", None]


def test_purpose_labels_precedence(spark):
    long_memo = "x" * 4990 + " Gift"
    rows = [("Purchase Refund",), ("payment",), ("TRANSFER",), ("Salary Gift",), (long_memo,), (None,)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(labels.purpose_label(F.col("p"))).collect()]
    assert got == ["💸 Purchase Refund", "payment", "TRANSFER", "💼 Salary Gift", "🎁 " + long_memo, None]


def test_money_text_and_branch_map_text(spark):
    df = spark.createDataFrame(
        [(Decimal("-5.00"), {"43.0, -70.0": Decimal("1000.00"), "34.0, -118.0": Decimal("150.00")}),
         (Decimal("1234567.50"), {}), (Decimal("0.10"), None)],
        "a decimal(28,2), m map<string,decimal(28,2)>",
    )
    got = df.select(labels.money_text(F.col("a")), labels.branch_map_text(F.col("m"))).collect()
    assert [tuple(r) for r in got] == [
        ("-5.00", "{'34.0, -118.0': 150.00, '43.0, -70.0': 1000.00}"),
        ("1234567.50", "{}"),
        ("0.10", "-"),
    ]
