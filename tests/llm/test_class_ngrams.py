"""Class bigrams against a plain model with the same classes, on small made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import class_ngrams as cn

KINDS = [[f"{stem}{i}" for i in range(12)] for stem in "dnv"]


def sentences(seed: int, n: int) -> list[str]:
    """Made-up sentences in which words of three kinds take turns."""
    rng = random.Random(seed)
    return [" ".join(rng.choice(KINDS[i % 3]) for i in range(rng.randrange(1, 4) * 3)) for _ in range(n)]


@pytest.mark.parametrize("frequent_words", [100_000, 20])
def test_score_matches_plain_model(spark, monkeypatch, frequent_words):
    """With few frequent words, most words go through the join."""
    monkeypatch.setattr(cn, "FREQUENT_WORDS", frequent_words)
    texts = [*sentences(1, 300), "", "d1 d1 d1", "Once only"]
    asked = [*sentences(2, 20), "", "never seen", "d1 never n2", "D1 N1"]
    training = spark.createDataFrame([(t.encode(),) for t in texts], "text binary").repartition(3)
    counts = cn.word_counts(training)
    model, classed = cn.trained(training, counts)
    own = {r["word"]: (r.n, r["class"]) for r in classed.collect()}
    assert {w: n for w, (n, _) in own.items()} == Counter(w for t in texts for w in cn.tokens(t.encode()))

    def before(words):
        return model.histories.read(words)[2].tolist()

    def unseen(word):
        return int(model.histories.member[model.histories.lexicon.units([word])[1]][0])

    follow, after, size, kinds = Counter(), Counter(), Counter(), Counter()
    for text in texts:
        words = cn.tokens(text.encode())
        for a, word in zip(before(words), words):
            follow[a, own[word][1]] += 1
            after[a] += 1
            size[own[word][1]] += 1
    for _, c in own.values():
        kinds[c] += 1
    total = sum(size.values())

    def chance(a, word):
        n, c = own.get(word, (0, None))
        c = unseen(word) if c is None else c
        share = (size[c] + cn.ADDED) / (total + cn.ADDED * cn.CLASSES)
        return (follow[a, c] + cn.TRANSITION_PRIOR * share) / (after[a] + cn.TRANSITION_PRIOR) * (n + cn.ADDED) / (size[c] + cn.ADDED * (kinds[c] + 1))

    docs = spark.createDataFrame([(i, i, t.encode()) for i, t in enumerate(asked)], "row bigint, doc_id bigint, text binary")
    found = {r.row: r for r in cn.score_texts(docs, training).collect()}
    assert len(found) == len(asked)
    for i, text in enumerate(asked):
        words = cn.tokens(text.encode())
        assert found[i].score == pytest.approx(sum(math.log10(chance(a, w)) for a, w in zip(before(words), words)), abs=1e-6)
        assert found[i].n_known == sum(w in own for w in words)
    # What is known of the order of words makes texts in that order likelier.
    assert sum(found[i].score - found[i].base_score for i in range(20)) > 20


def test_rounds_never_lower_the_likelihood(spark):
    training = spark.createDataFrame([(t.encode(),) for t in sentences(3, 300)], "text binary")
    lexicon = cn.Lexicon([], cn.np.zeros(0))
    member = cn.np.arange(cn.UNIT_WORDS + cn.ENDINGS) % cn.CLASSES
    histories = spark.sparkContext.broadcast(cn.Histories(lexicon, member, cn.np.zeros(0, int)))
    words = cn.distinct_histories(cn.words_with_classes_before(training, histories)).cache()

    def gain(follow):
        return sum(n * math.log(n / follow[:, b].sum()) for (_, b), n in cn.np.ndenumerate(follow) if n)

    tables = [cn.np.random.default_rng(1).random((cn.CLASSES, cn.CLASSES))]
    for _ in range(5):
        tables.append(cn.moved(words, tables[-1]))
    gains = [gain(t) for t in tables[1:]]
    assert all(later >= earlier - 1 for earlier, later in zip(gains, gains[1:])) and gains[-1] > gains[0]


def test_texts_are_read_twice(spark):
    """Once to count the words and once to look them up; all later steps read what was found."""
    reads = spark.sparkContext.accumulator(0)

    def read(text):
        reads.add(1)
        return text

    texts = sentences(4, 50)
    training = spark.createDataFrame([(t.encode(),) for t in texts], "text binary").select(F.udf(read, "binary")("text").alias("text"))
    docs = spark.createDataFrame([(1, 1, b"d1 n1 v1")], "row bigint, doc_id bigint, text binary")
    assert len(cn.score_texts(docs, training).collect()) == 1
    assert reads.value == 2 * len(texts)
