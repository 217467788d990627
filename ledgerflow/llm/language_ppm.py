"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes. A byte that did not follow
the longest known context escapes to the next shorter one, at the price of the escape's
probability. The tree's statistics are frozen after training, so the costs of all bytes that
followed a context, and of each context's escape, are tabulated once; the code length of a text
is then an exact sum of table entries, and the language with the shortest code wins.

The trees are trained on a bounded sample of labelled texts, at most about
``TEXTS_PER_LANGUAGE`` for each language, chosen by id hash.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, batch_of, hashed_fold, map_batches, text_bytes
from ledgerflow.session import broadcast_if_small, cut_lineage

TEXTS_PER_LANGUAGE = 1_000
TRAINING_FOLDS = 5
PIECE = 1 << 20

PADDING = b"\n\n\n"
FOLD_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
ASCII_LETTER = re.compile(rb"[A-Za-z]")
UNKNOWN = "und"


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "ignore")))


def four_byte_counts(docs: DataFrame) -> DataFrame:
    """(lang, code, n): how often each run of four bytes occurs in the texts of a language."""

    def count(batches: Batches) -> Batches:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.setdefault(lang, []).append(PADDING + text.as_py().translate(FOLD_CASE))
            for lang, parts in texts.items():
                codes = np.concatenate([_codes(part) for part in parts])
                values, counts = np.unique(codes, return_counts=True)
                yield batch_of(lang=[lang] * len(values), code=values, n=counts)

    rows = map_batches(docs.select("lang", text_bytes().alias("text")), count, "lang string, code bigint, n bigint")
    return rows.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def _codes(padded: bytes) -> np.ndarray:
    b = np.frombuffer(padded, np.uint8).astype(np.int64)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


class PpmModels:
    """Frozen context trees of several languages as sparse tables of code lengths in bits.

    Level i holds the runs of i + 1 bytes: a context of i bytes and its follower. Runs of up to
    two bytes are all listed, longer ones if they occur in a language.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        code, n = counts["code"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
        lang, langs = np.searchsorted(self.languages, counts["lang"]), len(self.languages)
        self.runs = [np.arange(1 << 8), np.arange(1 << 16), np.unique(code & 0xFFFFFF), np.unique(code)]
        self.contexts = [np.zeros(1, np.int64), self.runs[0], self.runs[1], np.unique(code >> 8)]
        self.cost = [np.empty((len(runs), langs), np.float32) for runs in self.runs]
        # The last row is for contexts that no language has: their escape is free.
        self.escape = [np.zeros((len(contexts) + 1, langs), np.float32) for contexts in self.contexts]
        shorter = [np.zeros(1 << 8, np.int64)]
        shorter += [np.searchsorted(self.runs[i - 1], self.runs[i] & (1 << 8 * i) - 1) for i in (1, 2, 3)]
        context = [np.searchsorted(c, runs >> 8) for c, runs in zip(self.contexts, self.runs)]
        for k in range(langs):
            own, p = lang == k, np.full(1, 1 / 256)
            for i, runs in enumerate(self.runs):
                place = np.searchsorted(runs, code[own] & (1 << 8 * (i + 1)) - 1)
                seen = np.bincount(place, n[own], len(runs))
                p, escape = self._extend(seen, context[i], len(self.contexts[i]), p[shorter[i]])
                self.cost[i][:, k] = -np.log2(p)
                self.escape[i][:-1, k] = -np.log2(escape)

    @staticmethod
    def _extend(counts: np.ndarray, context: np.ndarray, contexts: int, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of runs in their contexts, and each context's factor for all other bytes.

        The escape to the shorter context has as much weight as there are distinct followers,
        and is shared out among the bytes that did not follow, so each context sums to one.
        """
        seen = counts > 0
        total, distinct = np.bincount(context, counts, contexts), np.bincount(context, seen, contexts)
        left = np.maximum(1 - np.bincount(context, np.where(seen, shorter, 0.0), contexts), 1e-12)
        escape = np.where(distinct < 256, distinct, 0.0)
        weight = np.maximum(total + escape, 1)
        factor = np.where(total > 0, np.maximum(escape / weight / left, 1e-300), 1.0)
        return np.where(seen, counts / weight[context], factor[context] * shorter), factor

    @staticmethod
    def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sorted table, or -1."""
        place = np.minimum(np.searchsorted(table, values), len(table) - 1)
        return np.where(table[place] == values, place, -1)

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's model needs for the whole text."""
        padded = PADDING + text.translate(FOLD_CASE)
        bits = np.zeros(len(self.languages))
        for start in range(0, len(text), PIECE):
            codes = _codes(padded[start : start + PIECE + 3])
            for i in (3, 2, 1):
                place = self._find(self.runs[i], codes)
                bits += self.cost[i][place[place >= 0]].sum(0, dtype=np.float64)
                codes = codes[place < 0]
                if not len(codes):
                    break
                bits += self.escape[i][self._find(self.contexts[i], codes >> 8)].sum(0, dtype=np.float64)
                codes = codes & (1 << 8 * i) - 1
        return bits

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language with the shortest code and its probability under equal priors."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def trained(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> PpmModels:
    """Models of every language with a labelled, non-null text among docs (lang, text, doc_id)."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # One row per language; sent to the texts, so that only the sample is ever exchanged.
    sizes = cut_lineage(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")))
    share = (F.lit(1_000_000.0) * texts_per_language / F.col("texts")).cast("long")
    chosen = (
        labelled.select("lang", "text", "doc_id")
        .join(broadcast_if_small(sizes.withColumnRenamed("lang", "l")), F.col("lang") == F.col("l"))
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    )
    # The distinct four-byte runs of the bounded sample.
    return PpmModels(four_byte_counts(chosen).toArrow().to_pandas())


def identify(docs: DataFrame, models: PpmModels) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of docs, from its text alone.

    ``und`` with score 0 for a null text and one without any letter.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(models)

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            yield batch_of(
                doc_id=batch.column(0),
                lang_pred=pa.array([lang for lang, _ in found], pa.string()),
                score=pa.array([score for _, score in found], pa.float64()),
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")),
        predict, "doc_id bigint, lang_pred string, score double",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = hashed_fold("doc_id", TRAINING_FOLDS) == 0
    models = trained(docs.where(~held_out))
    return identify(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
