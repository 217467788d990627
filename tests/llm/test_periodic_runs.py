"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

import numpy as np
from corpus_texts import texts

from ledgerflow.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    _, ids = np.unique(words, return_inverse=True)
    found = {}
    for period in range(1, len(ids) // 2 + 1):
        differ = np.flatnonzero(ids[:-period] != ids[period:])
        starts, stops = np.append(0, differ + 1), np.append(differ, len(ids) - period)
        for k in np.flatnonzero(stops - starts + period >= max(12, 2 * period)):
            found.setdefault((int(starts[k]), int(stops[k] - starts[k]) + period), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(rng: random.Random) -> list[int]:
    """Words from a small vocabulary with repeated pieces, some of them repetitive themselves."""
    words: list[int] = []
    while len(words) < 150:
        piece = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.choice([1, 2, 3, 6, 10, 11, 22, 23, 40]))]
        if rng.random() < 0.3:
            piece = piece * rng.randint(2, 5) + [rng.randint(1, 3)]
        words += (piece * rng.randint(1, 6))[: rng.randint(1, 120)]
    return words


def test_runs_match_plain_search():
    rng = random.Random(8)
    several = [repetitive_words(rng) for _ in range(150)] + [[], [1], [1] * 11, [1] * 12, [1] * 3000]
    several += [([1] * n + [2]) * 3 for n in (5, 40, 100)]
    ends = np.cumsum([len(words) for words in several])
    together = periodic_runs.find_runs(np.array(sum(several, [])), ends)
    begins = ends - [len(words) for words in several]
    want = [(s + int(b), n, p) for words, b in zip(several, begins) for s, n, p in plain_runs(words)]
    assert len(want) > 300
    assert together == want


def test_transform_finds_every_repeated_block():
    rng = np.random.default_rng(9)
    words = rng.integers(1, 3, 300)
    padded = np.append(words, np.zeros(32, np.int64)).astype(np.uint64)
    squares = np.append(np.zeros(1, np.uint64), np.cumsum(padded * padded))
    found = zip(*periodic_runs._matches(padded, squares, np.arange(0, 260, 2), 8))
    want = {
        (b, q) for b in range(0, 260, 2) for q in range(1, 25) if (padded[b : b + 8] == padded[b + q : b + q + 8]).all()
    }
    assert set(found) == want and len(want) > 5


def test_documents_with_odd_texts(spark, docs, no_docs):
    extra = [(100 + i, " ".join(f"w{w}" for w in repetitive_words(random.Random(i)))) for i in range(20)]
    rows = texts() + extra
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, runs int")
    found = {r.doc_id: r for r in periodic_runs.run_digests(table).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        row = found[i]
        assert (row.n_runs, row.start) == (len(runs), longest and longest[0])
        if longest:
            assert (row.length, row.period) == longest[1:] and row.exponent_milli == 1000 * longest[1] // longest[2]
        assert row.runs_sha256 == hashlib.sha256(lines).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert periodic_runs.run_digests(docs).count() == docs.count()
    assert periodic_runs.run_digests(no_docs).count() == 0
