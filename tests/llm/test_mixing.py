"""The mix against a plain sharing out of words, with and without document ids."""

import random
from collections import Counter

import pytest

from ledgerflow.llm import mixing


def shared_out(sizes: dict) -> dict:
    """Targets by weight; a source above three times its size stops there, and the rest is shared again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        rest = sum(weights[s] for s in order if s not in full)
        targets = {s: 3 * sizes[s] if s in full else left * weights[s] / rest for s in order}
        over = {s for s in order if targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("with_ids", [True, False])
def test_sources_meet_plainly_shared_targets(spark, with_ids):
    rng = random.Random(5)
    shares = {"a": 10, "B": 300, "é": 40, "d": 200, None: 90}
    # Made-up texts; a number sets each apart.
    rows = [
        (source, f"t{source}{i} " + "w " * rng.randrange(12)) for source, n in shares.items() for i in range(n)
    ]
    docs = spark.createDataFrame([(i if with_ids else None, s, t) for i, (s, t) in enumerate(rows)], "doc_id bigint, source string, text string")
    sizes, taken = Counter(), Counter()
    for source, text in rows:
        sizes[source] += len(text.split())
    targets = shared_out(sizes)
    for r in mixing.mixed_documents(docs).collect():
        taken[r.source] += r.taken
    found = {r.source_size: r.target for r in mixing.mix(docs).collect()}
    assert found == pytest.approx({sizes[s]: t for s, t in targets.items()})
    assert all(abs(taken[s] - t) <= 12 for s, t in targets.items())
    # At least one source is too small for its weight.
    assert any(t == 3 * sizes[s] for s, t in targets.items())
