"""Toxicity scores from a logistic regression fitted by FTRL-proximal.

A text's features are its distinct words, word pairs and pairs of words with one word
between them, hashed to buckets. FTRL-proximal gives every bucket its own learning rate and
sets the weights of uninformative buckets to exactly zero, so that the fitted model is a
short list of weights, small enough to travel to every task.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A text without
words has no features and gets the base rate of the labelled texts.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, batch_of, hashed_fold, map_batches, mix64, text_bytes
from ledgerflow.session import ship_package_code

# Largest number of labelled rows, about, that the weights are fitted on.
LABELLED_ROWS = 20_000
BUCKETS = 1 << 22
PASSES = 5

# FTRL-proximal: learning rate, its smoothing, and the strengths of the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 5.0, 1.0

TOXIC_FROM = 0.3
# Documents of this fold of FOLDS are never learned from.
FOLDS, HELD_OUT = 4, 2

WORD_BYTES = bytes(b if b >= 0x80 or bytes([b]).isalnum() else 0x20 for b in range(256))


class WordHashes(dict):
    """crc32 of each word, worked out once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = zlib.crc32(word)
        return value


def buckets(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The buckets of a text's words, word pairs and pairs around one word, repeats included."""
    words = text.lower().translate(WORD_BYTES).split()
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    ahead = single << np.uint64(32)
    features = np.concatenate([single, ahead[:-1] | single[1:], ~(ahead[:-2] | single[2:])])
    return (mix64(features) % np.uint64(BUCKETS)).astype(np.int64)


class Model(NamedTuple):
    """The buckets that have a weight, their weights and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        """The weight of every bucket."""
        table = np.zeros(BUCKETS)
        table[self.buckets] = self.weights
        return table


def probability(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(rows: list[np.ndarray], toxic: np.ndarray, passes: int = PASSES) -> Model:
    """FTRL-proximal over the rows' buckets, in the given order, ``passes`` times.

    The intercept is a coordinate of its own without penalties.
    """
    gradients, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    bias, bias_squares = 0.0, 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    distinct = [np.unique(features) for features in rows]
    for _ in range(passes):
        for features, label in zip(distinct, toxic):
            z, n = gradients[features], squares[features]
            w = weights(z, n)
            error = probability(w.sum() + bias) - label
            rate = (np.sqrt(n + error * error) - np.sqrt(n)) / ALPHA
            gradients[features] = z + error - rate * w
            squares[features] = n + error * error
            bias_squares += error * error
            bias -= ALPHA * error / (BETA + np.sqrt(bias_squares))
    final = weights(gradients, squares)
    used = np.flatnonzero(final)
    return Model(used, final[used], bias)


def fitted(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Model:
    """Learn from at most about ``labelled_rows`` labelled documents, chosen by id hash.

    Of repeated labels of a document the highest counts. The chosen texts are brought
    together in one task; without any, every text scores 0.5.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, labelled_rows / max(known.count(), 1))
    chosen = (
        known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id")

    def learn(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        rows = sorted(
            (zlib.crc32(str(i).encode()), i, text, int(toxic > 0))
            for i, text, toxic in zip(*(table.column(c).to_pylist() for c in ("doc_id", "text", "toxic")))
        )
        model = fit([buckets(text, hashes) for _, _, text, _ in rows], np.array([row[3] for row in rows]))
        return pa.table({
            "bucket": np.append(model.buckets, -1), "weight": np.append(model.weights, model.intercept)
        })

    ship_package_code()
    found = texts.groupBy().applyInArrow(learn, "bucket bigint, weight double").toArrow().sort_by("bucket")
    bucket, weight = found.column("bucket").to_numpy(), found.column("weight").to_numpy()
    return Model(bucket[1:], weight[1:], float(weight[0])) if len(bucket) else Model(bucket, weight, 0.0)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row of docs; a null text counts as empty."""

    def score(batches: Batches) -> Batches:
        hashes, weights = WordHashes(), model.table()

        def toxic(text: bytes) -> float:
            found = buckets(text, hashes)
            return probability(weights[np.unique(found[weights[found] != 0])].sum() + model.intercept)

        for batch in batches:
            scores = [toxic(text.as_py()) for text in batch.column(1)]
            yield batch_of(doc_id=batch.column(0), score=pa.array(scores, pa.float64()))

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), score, "doc_id bigint, score double"
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the documents table, learning from the labels of all folds but one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = hashed_fold("doc_id", FOLDS) == HELD_OUT
    model = fitted(docs.where(~held_out), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
