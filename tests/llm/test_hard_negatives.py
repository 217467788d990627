"""Hard negatives against a plain search with Python's integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def vectors() -> list[tuple]:
    """Vectors with ties, and odd rows among them: nulls, infinite parts, unequal lengths, repeats."""
    rng = random.Random(4)
    rows = [(i, [rng.randint(-8, 8) / 16 for _ in range(6)], i % 3, "x") for i in range(2300)]
    rows += [(i, rows[i % 50][1], i % 4, "x") for i in range(2300, 2400)]
    rows += [
        (2400, None, 1, "x"), (2401, [1.0, None], 1, "x"), (2402, [math.nan] * 6, 1, "x"), (2403, [math.inf], 1, "x"),
        (2404, [0.5] * 6, None, "x"), (None, [0.9] * 6, 1, "x"), (2406, [], 1, "x"), (2407, [0.7] * 9, 2, "x"),
        (100, rows[100][1], rows[100][2], "again"), (7, rows[7][1], 2, "other label"),
    ]
    return rows


def plain(rows: list[tuple], is_anchor) -> set[tuple]:
    kept = {}
    for i, vector, label, _ in rows:
        if None in (i, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        kept[i] = min(kept.get(i, (9, [])), (label, vector))
    kept = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in kept.items()}
    found = set()
    for anchor in filter(is_anchor, kept):
        label, vector = kept[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, (other, v) in kept.items())
        for positive, i, _ in [r for r in ranked if r[2] and r[1] != anchor][: hard_negatives.POSITIVES]:
            low = [r for r in ranked if not r[2] and -80 * positive <= -100 * r[0] <= -100 * positive]
            for rank, (score, j, _) in enumerate(low[: hard_negatives.NEGATIVES], 1):
                found.add((anchor, i, rank, j, -positive, -score))
    return found


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_negatives_match_plain_search(spark, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        table = spark.createDataFrame(vectors(), SCHEMA).repartition(3)
        found = hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    want = plain(vectors(), lambda i: i % 50 == 0)
    assert len(found) == len(want) > 500
    assert {tuple(r) for r in found} == want


def test_products_are_exact_beyond_float32_and_float64():
    rng = np.random.default_rng(5)
    a, b = (rng.integers(-(1 << 20), 1 << 20, (4, 700)) for _ in range(2))
    limit = (1 << 40) * 700
    want = [[sum(int(x) * int(y) for x, y in zip(row, other)) for other in b] for row in a]
    assert hard_negatives.inner_products(a, b, limit).tolist() == want


def test_empty_table_and_too_large_components(spark):
    table = spark.createDataFrame(vectors(), SCHEMA)
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
    huge = spark.createDataFrame([(1, [1e30], 1, "x")], SCHEMA)
    with pytest.raises(ValueError, match="components of up to"):
        hard_negatives.hard_negatives(huge, F.lit(True))
