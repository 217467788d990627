"""Remove passages that occur more than once, by a distributed merge sort of suffixes.

A byte goes if some ``length``-byte string that covers it also starts anywhere else. Sorting
the suffix at every byte would move the corpus many times over, so suffixes start at anchors
only: the anchor of a window of ``length`` bytes is the place in it with the smallest hash of
GRAM bytes. Equal windows have equal anchors, at the same offset. An anchor serves a range of
neighbouring windows, its unit. Where one anchor is very common, places inside the passage around it
are anchors only of windows that have no other, so that the texts which share a passage part ways.

1. Anchors whose GRAM bytes occur once in the corpus are dropped (a count by hash).
2. Each task sorts its remaining suffixes and front-codes them: a suffix travels as the length
   of the prefix that it shares with the one before it, and the rest. Units that are equal
   within a task travel once; the places of the others need no merging and are spread over all
   groups, so that a very common passage doesn't fill one.
3. Runs meet by the hash of their first GRAM bytes and are merged with a loser tree that keeps
   the common prefixes of its entries, so that known prefixes are never compared again. The
   merge yields the common prefix of neighbours, hence of any two suffixes.
4. A window with ``offset`` bytes before its anchor occurs elsewhere if another suffix shares
   ``length - offset`` bytes after the anchor and the ``offset`` bytes before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, batch_of, map_batches, mix64, text_bytes
from ledgerflow.session import cut_lineage, ship_package_code

LENGTH = 400
GRAM = 64
# Window starts handled at once, which bounds the memory that a long text takes.
BLOCK = 1 << 19
PLACE_BITS = np.uint64(20)
SUFFIXES_PER_GROUP = 20_000
# Anchors with equal GRAM bytes that are merged together before other places are preferred.
COMMON = 100_000
# Columns added to the documents on their way.
KEY, ANCHORS = "_text_key", "_anchors"


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of length bytes; length is a power of two."""
    hashes, done = mix64(data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1
    while done < length:
        left = hashes[: len(hashes) - done] * np.uint64(0xD6E8FEB86659FD93 + 2 * done)
        left += hashes[done:]
        left ^= left >> np.uint64(32)
        hashes, done = left, done * 2
    return hashes


def units(text: bytes, length: int = LENGTH, common: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(anchor, first window, last window, gram hash) of every unit of the text.

    common: sorted hashes of grams that are anchors only of windows without any other gram.
    """
    found = []
    for start in range(0, len(text) - length + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(len(text) - start, BLOCK + length - 1), start)
        grams = gram_hashes(data, GRAM)
        order = mix64(grams) >> np.uint64(1)
        if common is not None and len(common):
            hashes = grams.view(np.int64)
            nearest = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)]
            order |= (nearest == hashes).astype(np.uint64) << np.uint64(63)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        lowest = (order >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        span, width = 1, length - GRAM + 1
        while 2 * span <= width:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        if span < width:
            lowest = np.minimum(lowest[: span - width], lowest[width - span :])
        anchor = (lowest & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        found.append((anchor[first] + start, first + start, last + start, grams[anchor[first]].view(np.int64)))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(map(np.concatenate, zip(*found)))


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of a and b, of which known bytes need no comparison."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class LoserTree:
    """Merges sorted, front-coded runs; yields (run, place in run, prefix shared with the last)."""

    def __init__(self, runs: list[tuple[list[bytes], list[int]]]):
        """runs: the strings of each run in order, and each one's prefix shared with the one before."""
        self.runs = runs
        self.at = [0] * len(runs)
        self.shared = [0] * len(runs)
        self.width = 1 << max(0, (len(runs) - 1).bit_length())
        self.losers = [-1] * self.width
        self.winner = self._build(1)

    def _build(self, node: int) -> int:
        if node >= self.width:
            run = node - self.width
            return run if run < len(self.runs) and self.runs[run][0] else -1
        return self._play(node, self._build(2 * node), self._build(2 * node + 1))

    def _play(self, node: int, a: int, b: int) -> int:
        """Leave the larger head at node, return the run of the smaller one (-1: run is over).

        Both heads follow the last output, so the one that shares more with it is smaller.
        """
        if a < 0 or b < 0:
            self.losers[node] = min(a, b)
            return max(a, b)
        if self.shared[a] == self.shared[b]:
            x, y = self.runs[a][0][self.at[a]], self.runs[b][0][self.at[b]]
            shared = common_prefix(x, y, self.shared[a])
            if x[shared : shared + 1] > y[shared : shared + 1]:
                a, b = b, a
            self.shared[b] = shared
        elif self.shared[a] < self.shared[b]:
            a, b = b, a
        self.losers[node] = b
        return a

    def __iter__(self):
        while self.winner >= 0:
            run = self.winner
            yield run, self.at[run], self.shared[run]
            self.at[run] += 1
            strings, shared = self.runs[run]
            if self.at[run] < len(strings):
                self.shared[run] = shared[self.at[run]]
                winner = run
            else:
                winner = -1
            node = (run + self.width) // 2
            while node:
                winner = self._play(node, winner, self.losers[node])
                node //= 2
            self.winner = winner


def repeated_offsets(before: list[bytes], low: np.ndarray, high: np.ndarray, twice: np.ndarray, shared: np.ndarray, length: int = LENGTH):
    """(suffix, offset) of the windows that occur elsewhere, for suffixes in sorted order.

    before: the bytes before each anchor; low, high: offsets of its first and last window;
    shared: prefix shared with the suffix before. Suffixes marked twice stand for several.
    """
    n, width = len(before), int(high.max()) if len(high) else 0
    joined = np.frombuffer(b"".join(text.rjust(width, b"\0") for text in before), np.uint8).reshape(n, width)
    left = np.zeros(n, np.uint64)
    for offset in range(width + 1):
        if offset:
            left = mix64(left + joined[:, width - offset] + np.uint64(0x9E3779B97F4A7C15))
        active = np.flatnonzero((low <= offset) & (offset <= high))
        if not len(active):
            continue
        run = np.cumsum(shared < length - offset)
        key = mix64(left[active] ^ mix64(run[active].astype(np.uint64) + np.uint64(1)))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        hit = twice[active].copy()
        hit[order[1:]] |= same
        hit[order[:-1]] |= same
        yield active[hit], offset


SUFFIX = (
    "group bigint, run bigint, seq bigint, shared int, rest binary, before binary, low int, high int, "
    "twice boolean, text_key bigint, anchor bigint"
)
_SUFFIX = pa.schema([
    ("group", pa.int64()), ("run", pa.int64()), ("seq", pa.int64()), ("shared", pa.int32()), ("rest", pa.binary()),
    ("before", pa.binary()), ("low", pa.int32()), ("high", pa.int32()), ("twice", pa.bool_()),
    ("text_key", pa.int64()), ("anchor", pa.int64()),
])
WINDOWS = "text_key bigint, first bigint, last bigint"


def _front_coded_runs(groups: int, length: int, common: np.ndarray):
    """Sorted runs of a task's suffixes; units equal within the run travel as one suffix."""

    def code(batches: Batches) -> Batches:
        from pyspark import TaskContext

        # Runs of one task differ by their batch.
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, batch.num_rows, 2048):
                run += 1
                seen: dict[tuple, list] = {}
                part = batch.slice(i, 2048)
                texts = part.column("text").cast(pa.binary())
                for key, text, places in zip(part.column(KEY).to_pylist(), texts, part.column(ANCHORS).to_pylist()):
                    text = text.as_py()
                    anchors, first, last, grams = units(text, length, common)
                    chosen = np.flatnonzero(np.isin(anchors, places))
                    for anchor, a, b, gram in zip(*(x[chosen].tolist() for x in (anchors, first, last, grams))):
                        unit = (gram % groups, text[anchor : b + length], text[a:anchor], anchor - b)
                        seen.setdefault(unit, []).append((key, anchor))
                previous, group, rows = b"", None, []
                for seq, unit in enumerate(sorted(seen)):
                    places = seen[unit]
                    if unit[0] != group:
                        group, previous = unit[0], b""
                    shared = common_prefix(previous, unit[1])
                    previous = unit[1]
                    rows.append((group, run, seq, shared, unit[1][shared:], unit[2], unit[3], len(unit[2]), len(places) > 1, *places[0]))
                    for key, anchor in places[1:]:
                        # Known to be repeated: only the place travels, to any group.
                        rows.append(((key + anchor) % groups, run, None, None, None, None, unit[3], len(unit[2]), True, key, anchor))
                    if len(rows) >= 20_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SUFFIX)], schema=_SUFFIX)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SUFFIX)], schema=_SUFFIX)

    return code


def _merged_windows(length: int):
    """Merge the runs of one group and list the windows that occur elsewhere."""

    def merge(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("run", "ascending"), ("seq", "ascending")])
        travelled = rows["seq"].is_valid()
        known, rows = rows.filter(pa.compute.invert(travelled)), rows.filter(travelled)
        keys, anchors = rows["text_key"].to_numpy(), rows["anchor"].to_numpy()
        found = [(
            known["text_key"].to_numpy(), known["anchor"].to_numpy() - known["high"].to_numpy(),
            known["anchor"].to_numpy() - known["low"].to_numpy(),
        )]
        if len(rows):
            runs, starts, last = [], [], None
            for place, (run, shared, rest) in enumerate(zip(*(rows[c].to_pylist() for c in ("run", "shared", "rest")))):
                if run != last:
                    runs.append(([], []))
                    starts.append(place)
                    last, text = run, b""
                text = text[:shared] + rest
                runs[-1][0].append(text)
                runs[-1][1].append(shared)
            merged = np.array([(starts[run] + at, shared) for run, at, shared in LoserTree(runs)], np.int64)
            order = merged[:, 0]
            before, low, high, twice = (rows[c].to_pylist() for c in ("before", "low", "high", "twice"))
            hits = list(repeated_offsets(
                [before[i] for i in order], np.array(low)[order], np.array(high)[order], np.array(twice)[order],
                merged[:, 1], length,
            ))
            suffix = np.concatenate([h for h, _ in hits]) if hits else np.zeros(0, np.int64)
            offset = np.concatenate([np.full(len(h), o) for h, o in hits]) if hits else suffix
            # Offsets of one suffix in a row become one range of windows.
            by = np.lexsort((offset, suffix))
            suffix, offset = suffix[by], offset[by]
            start = np.flatnonzero((np.diff(suffix, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1))
            end = np.append(start[1:], len(suffix))[: len(start)] - 1
            at = order[suffix[start]]
            found.append((keys[at], anchors[at] - offset[end], anchors[at] - offset[start]))
        return pa.table(dict(zip(("text_key", "first", "last"), map(np.concatenate, zip(*found)))))

    return merge


def _keyed(docs: DataFrame) -> DataFrame:
    """docs with a key: rows of one key are equal in id and text, and so are their windows."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def _anchors(texts: DataFrame, length: int, common: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """The anchors (gram, text_key, anchor) of all texts, and the grams (gram, n) of several anchors."""

    def find(batches: Batches) -> Batches:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                anchors, _, _, grams = units(text.as_py(), length, common)
                yield batch_of(gram=grams, text_key=np.full(len(grams), key), anchor=anchors)

    anchors = cut_lineage(map_batches(texts, find, "gram bigint, text_key bigint, anchor bigint"))
    # Cut off from its aggregate, so that Spark can split the join where one gram is very common.
    return anchors, cut_lineage(anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def _hashes(grams: DataFrame) -> np.ndarray:
    """Sorted hashes of the grams that occur over COMMON times, of which a corpus has few."""
    return np.array(sorted(r.gram for r in grams.where(F.col("n") > COMMON).select("gram").collect()), np.int64)


def _common_grams(texts: DataFrame, length: int, often: np.ndarray) -> np.ndarray:
    """Sorted hashes of the very common grams in windows whose anchor is one of often."""

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(found), return_counts=True)
        return batch_of(gram=grams[n > 1], n=n[n > 1])

    def count(batches: Batches) -> Batches:
        found, size = [], 0
        for batch in batches:
            for text in batch.column(1):
                text = text.as_py()
                _, first, last, grams = units(text, length)
                chosen = np.isin(grams, often)
                for a, b in zip(first[chosen].tolist(), last[chosen].tolist()):
                    found.append(gram_hashes(np.frombuffer(text, np.uint8, b + length - a, a), GRAM).view(np.int64))
                    size += len(found[-1])
                    if size > BLOCK:
                        yield counted(found)
                        found, size = [], 0
        if found:
            yield counted(found)

    return _hashes(map_batches(texts, count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")))


def grouped_suffixes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The suffixes that may be repeated, front-coded and dealt to the groups that merge them.

    docs carries the texts' key.
    """
    long = docs.select(KEY, text_bytes().alias("text")).where(F.octet_length("text") >= length)
    common = np.zeros(0, np.int64)
    anchors, repeated = _anchors(long, length, common)
    often = _hashes(repeated)
    if len(often):
        common = _common_grams(long, length, often)
        anchors, repeated = _anchors(long, length, common)
    places = cut_lineage(anchors.join(repeated, "gram", "left_semi").select("text_key", "anchor"))
    # The anchors of one text, at most one for each of its bytes.
    by_text = places.groupBy(F.col("text_key").alias(KEY)).agg(F.collect_set("anchor").alias(ANCHORS))
    groups = max(
        1, places.count() // SUFFIXES_PER_GROUP, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # All columns take part, so that this exchange of the texts also serves the final join.
    return map_batches(docs.join(by_text, KEY), _front_coded_runs(groups, length, common), SUFFIX)


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(text_key, firsts, lasts): ranges of starts of the length-byte strings that occur elsewhere.

    docs carries the texts' key.
    """
    windows = grouped_suffixes(docs, length).groupBy("group").applyInArrow(_merged_windows(length), WINDOWS)
    return windows.groupBy("text_key").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))


def _cut(length: int, kind: str):
    """Cuts the windows that start in the given ranges; kind: binary or string.

    Gives what is kept of each text and the number of runs removed. A string lacks the
    characters that a cut went through.
    """
    result = pa.struct([("kept", pa.string() if kind == "string" else pa.binary()), ("spans", pa.int64())])

    def cut(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        found = []
        for text, first, last in zip(texts, firsts, lasts):
            text, runs = text.as_py(), []
            for start, end in sorted(zip(first.as_py() or (), last.as_py() or ())):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end + length)
                else:
                    runs.append([start, end + length])
            ends = [0, *(end for _, end in runs)]
            starts = [*(start for start, _ in runs), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(ends, starts)) if runs else text
            found.append({"kept": kept.decode("utf-8", "ignore") if kind == "string" else kept, "spans": len(runs)})
        return pa.array(found, result)

    return F.arrow_udf(cut, f"kept {kind}, spans bigint")


def without_repeats(docs: DataFrame, length: int = LENGTH, kind: str = "binary") -> DataFrame:
    """docs with ``cut``: what is kept of each text, as binary or string, and the number of runs removed.

    Every occurrence of a repeated string goes, the first included. A null text is empty.
    """
    ship_package_code()
    keyed = _keyed(docs)
    windows = repeated_windows(keyed, length)
    return keyed.join(windows, F.col(KEY) == F.col("text_key"), "left").select(
        F.struct(*docs.columns).alias("document"), _cut(length, kind)(text_bytes(), "firsts", "lasts").alias("cut")
    )


def trimmed_documents(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """docs with repeated strings of length bytes cut from their texts; characters cut in half go too."""
    text = F.when(F.col("cut.spans") == 0, F.col("document.text")).otherwise(F.col("cut.kept"))
    return without_repeats(docs, length, "string").select(
        *[text.alias("text") if name == "text" else F.col(f"document.`{name}`") for name in docs.columns]
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every text of the documents table once repeated 400-byte strings are gone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long")
    return without_repeats(docs).select(
        "document.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("cut.kept")).alias("n_removed"),
        F.col("cut.spans").alias("n_spans"), F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
