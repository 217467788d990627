"""Fuzzy search for short license notices in whole texts.

A notice that may differ in k letters is split into k + 1 pieces: at least one piece must
occur unchanged (pigeonhole). The pieces are searched as plain strings; only around their
hits does the regex library test the whole notice with at most k errors, and report the
span and its edits.

Texts are reduced to words first: A-Z in lower case, and runs of letters, digits and
non-ASCII characters parted by single spaces.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, map_batches, text_bytes

# Phrases that are matched word by word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices that are matched with errors, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}

ERROR_SHARE = 0.07

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
TO_WORDS = bytes(
    ord(chr(b).lower()) if 65 <= b <= 90 else b if b in _WORD_BYTES else 32 for b in range(256)
)

MATCH = "struct<label:string,first_word:bigint,last_word:bigint,edits:int,text:string>"
RESULT = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    f"base_labels string, labels string, score double, matches array<{MATCH}>"
)


def seeds(notice: str, errors: int) -> list[tuple[int, bytes]]:
    """errors + 1 adjoining pieces of the notice with their offsets."""
    text, n = notice.encode(), errors + 1
    cuts = [len(text) * i // n for i in range(n + 1)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeSearch:
    def __init__(self, notices: Mapping[str, str] = NOTICES, error_share: float = ERROR_SHARE):
        self.notices = []
        for notice, label in notices.items():
            errors = int(len(notice) * error_share)
            pattern = b"(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (regex.escape(notice.encode(), special_only=True), errors)
            # The first finds the next match, the second the one of fewest edits within a span.
            patterns = regex.compile(b"(?e)" + pattern), regex.compile(b"(?b)" + pattern)
            self.notices.append((label, len(notice), errors, seeds(notice, errors), patterns))

    def find(self, words: bytes) -> list[dict]:
        """Matches in a reduced text: label, first and last word, edits and matched text."""
        found = []
        for label, length, errors, pieces, (following, closest) in self.notices:
            windows = []
            for offset, piece in pieces:
                at = words.find(piece)
                while at >= 0:
                    start = max(0, at - offset - errors - 1)
                    windows.append((start, at - offset + length + errors + 1))
                    at = words.find(piece, at + 1)
            done = -1
            for start, end in merged(windows):
                done = max(start, done)
                while m := following.search(words, done, min(end, len(words))):
                    m = closest.search(words, *m.span()) or m
                    if m.end() == m.start():
                        break
                    done = m.end()
                    first = words.count(b" ", 0, m.start())
                    found.append({
                        "label": label, "first_word": first, "last_word": first + m.group().count(b" "),
                        "edits": sum(m.fuzzy_counts), "text": m.group().decode("utf-8", "replace"), "length": length,
                    })
        return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def phrase_places(words: bytes, phrases: Mapping[str, str] = PHRASES) -> list[tuple[int, str]]:
    """(start word, label) of every place where a phrase's words stand consecutively."""
    padded, places = b" " + words + b" ", []
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        at = padded.find(wanted)
        while at >= 0:
            places.append((padded.count(b" ", 0, at), label))
            at = padded.find(wanted, at + 1)
    return places


def scan_notices(docs: DataFrame, search: NoticeSearch | None = None) -> DataFrame:
    """One row per row of docs: word and phrase counts, labels, score and fuzzy matches.

    score is 1 for an exact phrase, else one less the edits per letter of the best match, else
    0. A null text has no words. Matches of one notice do not overlap.
    """
    search = search or NoticeSearch()

    def scan(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                split = text.as_py().translate(TO_WORDS).split()
                words = b" ".join(split)
                places = phrase_places(words)
                matches = search.find(words)
                base = {label for _, label in places}
                starts = [start for start, _ in places]
                closeness = [1 - m["edits"] / m.pop("length") for m in matches]
                rows.append({
                    "doc_id": doc_id, "n_words": len(split), "n_base": len(places),
                    "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {m["label"] for m in matches})),
                    "score": 1.0 if places else max(closeness, default=0.0), "matches": matches,
                })
            yield pa.RecordBatch.from_pylist(rows, schema=_RESULT)

    return map_batches(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), scan, RESULT)


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("matches", pa.list_(pa.struct([
        ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32()),
        ("text", pa.string()),
    ]))),
])


def document_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in the documents table."""
    return scan_notices(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("matches")
