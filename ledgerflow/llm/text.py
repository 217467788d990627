"""Text handling shared by the corpus operators.

Texts travel to Python as UTF-8 bytes. For bytes, ``lower()`` changes A-Z only and
``split()`` splits at exactly the characters space and \\x09-\\x0D, so words are the
maximal runs of ``[^\\x20\\x09-\\x0D]`` without any per-character work in Python.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage, ship_package_code

WORD = r"[^\x20\x09-\x0D]+"

Batches = Iterator[pa.RecordBatch]


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def hashed_fold(column: str, folds: int) -> Column:
    """crc32 of the column's text modulo folds; a null counts as the empty string."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def return_free_memory() -> None:
    """Give memory that this process has freed back to the system, where the C library can (glibc)."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: str) -> DataFrame:
    """mapInArrow with this package's code shipped to the workers by value.

    Workers wait for further tasks, so each gives back what a task has freed.
    """
    ship_package_code()

    def run(batches: Batches) -> Batches:
        yield from function(batches)
        return_free_memory()

    return df.mapInArrow(run, schema)


def batch_of(**columns) -> pa.RecordBatch:
    """A record batch of arrays, lists or numpy arrays."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that close inputs land far apart (splitmix64)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows (..., n) of highest n, at most limit of them and all or none of equal n.

    The least n is found from a histogram in steps of a quarter power of two, some hundred
    rows at any size, so no rows are sorted or sent to the driver.
    """
    counts = cut_lineage(counts)
    step = F.floor(4 * F.log2("n"))
    total, least = 0, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > limit:
            least = row["step"] + 1
            break
    return counts.where(step >= least)
