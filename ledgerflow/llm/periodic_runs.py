"""Find stretches of text that repeat themselves, such as a sentence printed over and over.

A run is a stretch of at least MIN_LENGTH words in which words ``period`` places apart are
equal, at least two periods long, that can't be made longer on either side. The period is the
smallest that fits.

Comparing every word with every later one would take quadratic time. Blocks of 4, 8, 16, ...
words find the periods instead, each size those of about 1.5 to 3 times its length:

1. A block starts at every half length, so every run holds a whole block and its copy one
   period on. Blocks with a word that doesn't come again soon enough are left out.
2. With words as numbers, the squared differences between a block and all places of the
   window after it add up to zero exactly where the block occurs again. These sums are a
   convolution, worked out for all places at once by a number-theoretic transform.
3. The distance of an occurrence is a possible period. Comparing words outwards from the
   block gives the run's ends, and also proves the match.

Blocks inside a run that smaller blocks have found are left out, so that long monotonous
texts take no longer than others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, batch_of, map_batches, text_bytes

MIN_LENGTH = 12
SMALLEST_BLOCK = 4

# Transforms are taken modulo this prime, 15 * 2**27 + 1, of which 31 is a primitive root.
PRIME = 2013265921
ROOT = 31

# Numbers that are transformed together, unless a single window is longer.
CELLS = 1 << 19
# Bytes of text that are searched together, unless a single text is longer.
GROUP_BYTES = 1 << 21

Run = tuple[int, int, int]


def _mod(values: np.ndarray) -> np.ndarray:
    return values - values // PRIME * PRIME


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo PRIME; count is a power of two."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, _mod(powers * np.uint64(pow(base, len(powers), PRIME)))])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every row, in bit-reversed order."""
    n, size = rows.shape
    roots, half = _powers(pow(ROOT, (PRIME - 1) // size, PRIME), size), size // 2
    while half:
        pairs = rows.reshape(n, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        turned = _mod((low + np.uint64(PRIME) - high) * roots[:: size // (2 * half)][:half])
        rows, half = np.stack([_mod(low + high), turned], axis=2), half // 2
    return rows.reshape(n, size)


def _restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose transform is given."""
    n, size = rows.shape
    roots, half = _powers(pow(ROOT, -(PRIME - 1) // size, PRIME), size), 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        low, high = pairs[:, :, 0], _mod(pairs[:, :, 1] * roots[:: size // (2 * half)][:half])
        rows, half = np.stack([_mod(low + high), _mod(low + np.uint64(PRIME) - high)], axis=2), 2 * half
    return _mod(rows.reshape(n, size) * np.uint64(pow(size, -1, PRIME)))


def _matches(words: np.ndarray, squares: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of all places up to 3 * block after each start where its block occurs again.

    words is padded with 4 * block zeros; squares holds the running sum of its squares. As sums
    are taken modulo PRIME, a place may be reported wrongly, but none is missed.
    """
    found = [(np.zeros(0, np.int64),) * 2]
    for low in range(0, len(starts), max(1, CELLS // (4 * block))):
        part = starts[low : low + max(1, CELLS // (4 * block))]
        windows = words[part[:, None] + np.arange(4 * block)]
        # Reversed around place 0, so that the cyclic convolution sums up products at equal places.
        blocks = np.zeros_like(windows)
        blocks[:, 0], blocks[:, : -block : -1] = windows[:, 0], windows[:, 1:block]
        products = _restore(_mod(_transform(windows) * _transform(blocks)))[:, : 3 * block + 1]
        places = part[:, None] + np.arange(3 * block + 1)
        sums = _mod(squares[places + block] - squares[places])
        equal = _mod(sums + sums[:, :1]) == _mod(2 * products)
        row, distance = np.nonzero(equal[:, 1:])
        found.append((part[row], distance + 1))
    return tuple(np.concatenate(x) for x in zip(*found))


def _agreeing(words: np.ndarray, at: int, period: int, stop: int, step: int) -> int:
    """The first place from ``at`` towards ``stop`` whose word differs from that one period on."""
    size = 64
    while (stop - at) * step > 0:
        end = at + step * min(size, (stop - at) * step)
        low, high = (at, end) if step > 0 else (end + 1, at + 1)
        differ = np.flatnonzero(words[low:high] != words[low + period : high + period])
        if len(differ):
            return low + int(differ[0] if step > 0 else differ[-1])
        at, size = end, 2 * size
    return stop


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[Run]:
    """All runs (start, length, period) in texts that lie end to end in words, by start and period.

    words holds a number from 1 for each word; ends, ascending, the place after each text's last one.
    """
    n, lengths = len(words), np.diff(ends, prepend=0)
    longest = int(lengths.max(initial=0))
    if longest < MIN_LENGTH:
        return []
    end_of = np.repeat(ends, lengths)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n)
    again[order[:-1]] = np.where(words[order[1:]] == words[order[:-1]], np.diff(order), n)
    # How far the known run that covers a place reaches.
    reach = np.zeros(n, np.int64)

    periods: dict[tuple[int, int], int] = {}
    unsettled: list[Run] = []
    block = SMALLEST_BLOCK
    while block == SMALLEST_BLOCK or 2 * (3 * block // 2 - 1) <= longest:
        # In a run of period p, a block of p words or more occurs at multiples of p only.
        for start, length, period in (run for run in unsettled if run[2] <= block):
            reach[start : start + length] = np.maximum(reach[start : start + length], start + length)
        unsettled = [run for run in unsettled if run[2] > block]

        missing = np.concatenate([[0], np.cumsum(again > 3 * block)])
        starts = np.arange(0, n - block, block // 2)
        starts = starts[
            (missing[starts + block] == missing[starts]) & (starts + block < end_of[starts])
            & (reach[starts] < np.minimum(starts + 4 * block, end_of[starts]))
        ]
        if len(starts):
            padded = np.concatenate([words, np.zeros(4 * block, np.int64)]).astype(np.uint64)
            squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mod(padded * padded))])
            starts, distances = _matches(padded, squares, starts, block)
            new = (starts + distances + block <= end_of[starts]) & (starts + distances + block > reach[starts])
            last, stop = 0, 0
            for distance, start in sorted(zip(distances[new].tolist(), starts[new].tolist())):
                if distance == last and start < stop:
                    continue
                text_end = int(end_of[start])
                text_start = text_end - int(lengths[np.searchsorted(ends, start, side="right")])
                stop = _agreeing(words, start, distance, text_end - distance, 1)
                first = _agreeing(words, start, distance, text_start - 1, -1) + 1
                last, length = distance, stop - first + distance
                if length >= max(MIN_LENGTH, 2 * distance) and distance < periods.get((first, length), n):
                    periods[first, length] = distance
                    unsettled.append((first, length, distance))
        block *= 2
    return sorted((start, length, period) for (start, length), period in periods.items())


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of every text, for as many texts at a time as GROUP_BYTES allows."""
    group, size = [], 0
    for text in texts:
        data = text.as_py()
        if group and size + len(data) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(data.split())
        size += len(data)
    if group:
        yield group


def _searched(group: list[list[bytes]]) -> Iterator[tuple[list[Run], bytes]]:
    """The runs of every text and the text without their repetitions."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = lambda: len(numbers) + 1
    ends = np.cumsum([len(words) for words in group], dtype=np.int64)
    ids = np.fromiter((numbers[word] for words in group for word in words), np.int64, int(ends[-1]))
    runs: dict[int, list[Run]] = defaultdict(list)
    for start, length, period in find_runs(ids, ends):
        text = int(np.searchsorted(ends, start, side="right"))
        runs[text].append((start - int(ends[text]) + len(group[text]), length, period))
    for i, words in enumerate(group):
        if i in runs:
            kept = np.ones(len(words), bool)
            for start, length, period in runs[i]:
                kept[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        yield runs.get(i, []), b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of docs.

    runs lists (start, length, period) in words, by start, then period. collapsed is the text's
    words joined by single spaces, without those that lie in a run after its first period. A
    null or empty text has no runs and collapses to an empty one; other columns are ignored.
    """
    numbers = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Batches) -> Batches:
        for batch in batches:
            found = [result for group in _groups(batch.column(1)) for result in _searched(group)]
            yield batch_of(
                doc_id=batch.column(0),
                runs=pa.array([[dict(zip(numbers.names, run)) for run in runs] for runs, _ in found], pa.list_(numbers)),
                collapsed=pa.array([text for _, text in found], pa.binary()).cast(pa.string()),
            )

    return map_batches(
        docs.select("doc_id", text_bytes().alias("text")), search,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """One row of figures per document: its number of runs, the longest, and digests.

    Of runs of equal length the first counts, then that of smallest period; without runs these
    columns are null. The digests are those of all runs, a line each, and of the collapsed text.
    """
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"),
        start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
