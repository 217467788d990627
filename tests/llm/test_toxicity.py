"""Toxicity scores: the fitted weights against a plain FTRL-proximal, and held-out accuracy."""

import math
import random
from collections import defaultdict

import numpy as np
from corpus_texts import sentence

from ledgerflow.llm import toxicity


def plain_ftrl(rows, labels, passes):
    """FTRL-proximal coordinate by coordinate, as its authors state it."""
    z, n, bias, bias_n = defaultdict(float), defaultdict(float), 0.0, 0.0

    def weight(i):
        if abs(z[i]) <= toxicity.L1:
            return 0.0
        shrunk = z[i] - math.copysign(toxicity.L1, z[i])
        return -shrunk / ((toxicity.BETA + math.sqrt(n[i])) / toxicity.ALPHA + toxicity.L2)

    for _ in range(passes):
        for row, label in zip(rows, labels):
            w = {i: weight(i) for i in set(row)}
            g = 1 / (1 + math.exp(-sum(w.values()) - bias)) - label
            for i in w:
                sigma = (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / toxicity.ALPHA
                z[i] += g - sigma * w[i]
                n[i] += g * g
            bias_n += g * g
            bias -= toxicity.ALPHA * g / (toxicity.BETA + math.sqrt(bias_n))
    return {i: weight(i) for i in z if weight(i)}, bias


def test_weights_match_plain_ftrl():
    rng = random.Random(1)
    labels = [rng.randint(0, 1) for _ in range(120)]
    rows = [[rng.randint(0, 30) for _ in range(8)] + [50 + label] for label in labels]
    weights, bias = plain_ftrl(rows, labels, 3)
    model = toxicity.fit([np.array(row) for row in rows], np.array(labels), 3)
    assert len(weights) > 1 and model.buckets.tolist() == sorted(weights)
    np.testing.assert_allclose(model.weights, [weights[i] for i in sorted(weights)])
    assert math.isclose(model.intercept, bias)


def test_features_are_words_pairs_and_skipped_pairs():
    hashes = toxicity.WordHashes()
    found = toxicity.buckets(b"One, TWO\nthree", hashes)
    assert len(found) == 3 + 2 + 1
    assert set(found) == set(toxicity.buckets("one two - three".encode(), hashes))
    assert len(toxicity.buckets(b" !\n", hashes)) == 0 and len(toxicity.buckets(b"one", hashes)) == 1


def test_learned_word_pair_is_found_in_new_texts(spark, docs, no_docs):
    """Two made-up words are an insult only side by side."""
    rng = random.Random(2)

    def text(toxic):
        words = sentence(rng, rng.randint(20, 60)).split()
        at = rng.randint(0, len(words))
        return " ".join(words[:at] + (["zork", "blat"] if toxic else ["blat", "zork"]) + words[at:])

    rows = [(i, text(i % 3 == 0), "extra") for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame(
        [(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (5, None), (3, 0)], "doc_id bigint, toxic int"
    )
    model = toxicity.fitted(table, labels)
    scores = {r.doc_id: r.score for r in toxicity.scored(table, model).collect()}
    wrong = [i for i in range(600, 900) if (scores[i] >= toxicity.TOXIC_FROM) != (i % 3 == 0)]
    assert len(scores) == 900 and len(wrong) < 10
    assert len(model.buckets) < 1000

    odd = toxicity.scored(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.scored(no_docs, model).count() == 0
    unlabelled = toxicity.fitted(table, labels.where("false"))
    assert {r.score for r in toxicity.scored(docs, unlabelled).collect()} == {0.5}
