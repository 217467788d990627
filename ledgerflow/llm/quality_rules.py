"""Quality rules: fixed limits on rule statistics, then an isolation forest over them.

Each text gets counts (words, symbols, capitals, repeated lines and word windows). Fixed
limits reject very short and very repetitive texts. The forest then looks for texts with
unusual shares of symbols and capitals: random splits isolate them after few steps. Its trees and
its threshold come from all labelled rows, where losing a good document weighs as much as keeping
``GOOD_WEIGHT`` bad ones. Shares are rounded down to a grid, so that Spark can count the labelled
rows by cell and the table of cells stays small however many rows there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, batch_of, map_batches, text_bytes
from ledgerflow.session import cut_lineage, ship_package_code

TREES = 200
TREE_DEPTH = 8
GOOD_WEIGHT = 10.0

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)

# Shares of symbols and capitals: below the first figure texts count as equally normal,
# above the second as equally odd, so that the forest's splits fall in between.
SYMBOL_RANGE = (0.0, 0.1)
CAPITAL_RANGE = (0.05, 0.3)
# Steps of the grid within each range.
STEPS = 256

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")
COUNTS = ", ".join(f"{name} bigint" for name in STATISTICS)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window occurring at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, until = 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, until)
            until = i + 3
    return covered


def statistics(text: bytes) -> tuple[int, ...]:
    """The counts named in STATISTICS; lines count only if they hold a word."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACES + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(text.translate(None, NOT_UPPER)),
    )


def shares(counts: np.ndarray) -> np.ndarray:
    """Features of the forest: the grid steps of the shares of symbols and of capitals among the letters."""
    chars = np.maximum(counts[:, 1], 1)
    return np.column_stack([
        np.floor((np.clip(counts[:, column] / chars, low, high) - low) / (high - low) * STEPS).astype(np.int64)
        for column, (low, high) in ((2, SYMBOL_RANGE), (5, CAPITAL_RANGE))
    ])


class IsolationForest:
    """Random split trees; texts that are isolated after few splits score near 1.

    Each tree splits all rows; times says how often each of them occurs.
    """

    def __init__(self, rows: np.ndarray, times: np.ndarray, trees: int = TREES, depth: int = TREE_DEPTH, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = depth
        self.scale = max(self._unsplit(times.sum()), 1e-9)
        nodes = 2 ** (self.depth + 1)
        # Node i of a tree has the children 2i and 2i + 1; a leaf's split sends all rows left.
        self.feature = np.zeros((trees, nodes), np.int64)
        self.cut = np.full((trees, nodes), np.inf)
        self.length = np.zeros((trees, nodes))
        for tree in range(trees):
            self._grow(rng, tree, 1, 0, rows, times)

    @staticmethod
    def _unsplit(n: int) -> float:
        """Mean path length of an unsuccessful search among n rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0

    def _grow(self, rng: np.random.Generator, tree: int, node: int, depth: int, rows: np.ndarray, times: np.ndarray) -> None:
        spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if depth == self.depth or len(spread) == 0:
            end, length = node, depth + self._unsplit(times.sum())
            self.length[tree, end] = length
            while 2 * end < self.length.shape[1]:
                end *= 2
                self.length[tree, end] = length
            return
        feature = rng.choice(spread)
        low, high = rows[:, feature].min(), rows[:, feature].max()
        cut = rng.uniform(low, high)
        self.feature[tree, node], self.cut[tree, node] = feature, cut
        left = rows[:, feature] <= cut
        self._grow(rng, tree, 2 * node, depth + 1, rows[left], times[left])
        self._grow(rng, tree, 2 * node + 1, depth + 1, rows[~left], times[~left])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, length in zip(self.feature, self.cut, self.length):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[every, feature[node]] > cut[node])
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / self.scale)


def calibrated(scores: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray, good_weight: float = GOOD_WEIGHT) -> float:
    """The score above which rows are rejected, best for the n_good and n_bad labelled rows of each score.

    Maximises the share of bad rows rejected less good_weight times the share of good
    ones; infinite if there are no bad rows or no limit gains anything.
    """
    if not n_good.any() or not n_bad.any():
        return np.inf
    order = np.argsort(-scores, kind="stable")
    ranked = scores[order]
    gain = np.cumsum(n_bad[order]) / n_bad.sum() - good_weight * np.cumsum(n_good[order]) / n_good.sum()
    last_of_ties = np.append(ranked[1:] != ranked[:-1], True)
    gain = np.where(last_of_ties, gain, -np.inf)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return np.inf
    return float((ranked[best] + ranked[best + 1]) / 2) if best + 1 < len(ranked) else float(ranked[best]) - 1e-9


def _counted(texts: Iterable[bytes]) -> np.ndarray:
    return np.array([statistics(text) for text in texts], np.int64).reshape(-1, len(STATISTICS))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, the counts of STATISTICS) of every text; a null text counts as empty."""

    def measure(batches: Batches) -> Batches:
        for batch in batches:
            counts = _counted(text.as_py() for text in batch.column(1))
            yield batch_of(doc_id=batch.column(0), **dict(zip(STATISTICS, counts.T)))

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), measure, f"doc_id bigint, {COUNTS}"
    )


def _base_failed(counts: np.ndarray) -> np.ndarray:
    n_words, repeats = counts[:, 0], counts[:, STATISTICS.index("n_repeat_words")]
    return (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)


def _verdicts(counts: np.ndarray, model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(failed the fixed limits, anomaly score, rejected) of every row of counts."""
    failed = _base_failed(counts)
    if model is None:
        return failed, np.zeros(len(counts)), failed
    forest, threshold = model
    scores = forest.scores(shares(counts))
    return failed, scores, failed | (scores > threshold)


def fitted(counted: DataFrame, labels: DataFrame):
    """(forest, threshold) from all labelled rows of counted, the result of measured.

    None if no labelled document passes the fixed limits.
    """

    def place(batches: Batches) -> Batches:
        for batch in batches:
            counts = np.column_stack([batch.column(name) for name in STATISTICS]).reshape(-1, len(STATISTICS))
            passed = ~_base_failed(counts)
            symbols, capitals = shares(counts[passed]).T
            yield batch_of(doc_id=batch.column("doc_id").filter(pa.array(passed)), symbols=symbols, capitals=capitals)

    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    placed = map_batches(counted, place, "doc_id bigint, symbols bigint, capitals bigint").join(known, "doc_id")
    # One row per cell of the grid, at most (STEPS + 1)^2.
    cells = placed.groupBy("symbols", "capitals").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    found = cells.orderBy("symbols", "capitals").toPandas().to_numpy(np.int64)
    if not len(found):
        return None
    features, n_good, n_bad = found[:, :2], found[:, 2], found[:, 3]
    forest = IsolationForest(features, n_good + n_bad)
    return forest, calibrated(forest.scores(features), n_good, n_bad)


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, anomaly, kept) for every row of docs.

    Without usable labels only the fixed limits reject. Repeated rows are judged alike.
    """
    counted = cut_lineage(measured(docs))
    model = fitted(counted, labels)

    def judge(batches: Batches) -> Batches:
        for batch in batches:
            counts = np.column_stack([batch.column(name) for name in STATISTICS]).reshape(-1, len(STATISTICS))
            failed, scores, rejected = _verdicts(counts, model)
            yield batch_of(
                doc_id=batch.column("doc_id"), **dict(zip(STATISTICS, counts.T)),
                base_failed=pa.array(failed), anomaly=scores, kept=pa.array(~rejected),
            )

    return map_batches(counted, judge, f"doc_id bigint, {COUNTS}, base_failed boolean, anomaly double, kept boolean")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that pass. Each row is judged by its own text, whatever its id."""
    model = fitted(measured(docs), labels)
    ship_package_code()

    def passes(texts: pa.Array) -> pa.Array:
        return pa.array(~_verdicts(_counted(text.as_py() for text in texts), model)[2])

    return docs.where(F.arrow_udf(passes, "boolean")(text_bytes()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the documents table, calibrated on the labels table."""
    return judged(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
