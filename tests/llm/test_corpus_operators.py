"""Corpus operators against brute force, exact round trips and held-out accuracy."""

import base64
import glob
import gzip
import hashlib
import math
import random
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_texts import sentence, texts
from ledgerflow.llm import (
    class_ngrams,
    decontamination,
    language_ppm,
    license_notices,
    mixing,
    piece_counts,
    quality_rules,
    repeated_passages,
    shingle_join,
    web_archives,
)
from ledgerflow.llm.text import text_bytes

TEXTS = texts()


def as_bytes(text):
    return (text or "").encode()


def test_similarity_join_matches_all_pairs(docs, no_docs):
    sets = {}
    for i, text in TEXTS:
        words = as_bytes(text).lower().split()
        if i is not None:
            sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert found.pop(None)[1] == 30
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert root[32] == 30 and root[39] == 38
    kept = shingle_join.one_of_each(docs)
    assert kept.columns == docs.columns and {31, 32, 39}.isdisjoint(r.doc_id for r in kept.collect())
    assert shingle_join.similar_documents(no_docs).count() == 0


def test_repeated_passages_match_all_windows(docs, no_docs):
    length, seen = repeated_passages.LENGTH, Counter()
    for _, text in TEXTS:
        data = as_bytes(text)
        seen.update(data[s : s + length] for s in range(len(data) - length + 1))
    want = Counter()
    for i, text in TEXTS:
        data = as_bytes(text)
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if seen[data[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        want[i, bytes(b for b, g in zip(data, gone) if not g), len(re.findall(b"\1+", bytes(gone)))] += 1
    found = repeated_passages.without_repeats(docs).select("document.doc_id", "cut.*").collect()
    assert Counter((r.doc_id, bytes(r.kept), r.spans) for r in found) == want
    assert repeated_passages.trimmed_documents(docs).columns == docs.columns
    assert repeated_passages.trimmed_documents(no_docs).count() == 0


def test_places_of_a_very_common_passage_are_spread_over_groups(spark):
    # Every 400 bytes of a ruled line are the same passage.
    docs = spark.createDataFrame([(i, "-" * 1500) for i in range(4)], "doc_id bigint, text string")
    keyed = docs.withColumn(repeated_passages.KEY, F.xxhash64("doc_id", "text"))
    sizes = [r["count"] for r in repeated_passages.grouped_suffixes(keyed).groupBy("group").count().collect()]
    assert sum(sizes) == 4 * 1101
    assert len(sizes) > 1 and max(sizes) < 1.2 * sum(sizes) / len(sizes)
    assert [(len(r.kept), r.spans) for r in repeated_passages.without_repeats(docs).select("cut.*").collect()] == [(0, 1)] * 4


def test_texts_that_share_a_very_common_passage_part_ways(spark, monkeypatch):
    rng = random.Random(8)
    passage = sentence(rng, 200)[:450]
    rows = [(i, f"{rng.random()} {sentence(rng, 90)}{passage}{sentence(rng, 90)} {rng.random()}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    keyed = docs.withColumn(repeated_passages.KEY, F.xxhash64("doc_id", "text"))
    found = []
    for common in (10**9, 60):
        monkeypatch.setattr(repeated_passages, "COMMON", common)
        sizes = [r["count"] for r in repeated_passages.grouped_suffixes(keyed).groupBy("group").count().collect()]
        cut = repeated_passages.without_repeats(docs).select("document.doc_id", "cut.*").collect()
        found.append((max(sizes) * len(sizes) / sum(sizes), sorted((r.doc_id, bytes(r.kept), r.spans) for r in cut)))
    (together, expected), (apart, kept) = found
    assert kept == expected and all(spans == 1 for _, _, spans in kept)
    assert together > 2 and apart < 1.5


def test_pipeline_cuts_passages_of_just_over_fifty_words(spark):
    rng = random.Random(6)
    passage = " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(52))
    rows = [(i, f"{sentence(rng, 80)} {passage} {sentence(rng, 80)}") for i in range(2)]
    cut = corpus_pipeline.repeated_text(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert len(cut) == 2 and not any(passage[10:-10] in r.text for r in cut)
    assert all(len(r.text) <= len(rows[r.doc_id][1]) - len(passage) for r in cut)


def test_filters_treat_rows_without_id_and_repeated_rows_alike(spark):
    rng = random.Random(7)
    texts = [sentence(rng, 120) for _ in range(4)]
    near = texts[0].rsplit(" ", 1)[0] + " changed"
    rows = [(1, texts[0]), (1, texts[0]), (2, near), (None, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2])]
    rows += [(4, texts[3]), (4, texts[2]), (None, "too short"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = Counter((r.doc_id, r.text) for r in shingle_join.one_of_each(docs).collect())
    assert kept == Counter([(1, texts[0]), (None, texts[1]), (3, texts[2]), (4, texts[3]), (None, "too short"), (5, None)])
    items = spark.createDataFrame([(1, " ".join(texts[1].split()[20:60]))], "item_id bigint, text string")
    clean = Counter((r.doc_id, r.text) for r in decontamination.clean_documents(docs, items).collect())
    assert clean == Counter(row for row in rows if row[1] != texts[1])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    good = Counter((r.doc_id, r.text) for r in quality_rules.good_documents(docs, labels).collect())
    assert good == Counter(row for row in rows if row[1] not in (None, "too short"))


def test_loser_tree_merges_and_knows_prefixes():
    rng = random.Random(5)
    runs = []
    for _ in range(7):
        run = sorted("".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(rng.randint(0, 30)))
        runs.append((run, [repeated_passages.common_prefix(a, b) for a, b in zip([b"", *run], run)]))
    merged = [(runs[run][0][at], shared) for run, at, shared in repeated_passages.LoserTree(runs)]
    assert [text for text, _ in merged] == sorted(text for run, _ in runs for text in run)
    for (a, _), (b, shared) in zip(merged, merged[1:]):
        assert shared == repeated_passages.common_prefix(a, b)


def test_class_bigrams_score_texts(docs, no_docs):
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_bytes().alias("text"))
    counts = Counter(w for _, t in TEXTS for w in [*as_bytes(t).lower().split(), b" "])
    total, distinct = sum(counts.values()), len(counts)
    found = class_ngrams.score_texts(rows, rows).collect()
    assert len(found) == len(TEXTS)
    by_id = dict(TEXTS)
    for r in found:
        words = [*as_bytes(by_id[r.doc_id]).lower().split(), b" "]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), len(words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    untrained = class_ngrams.score_texts(rows, rows.limit(0)).collect()
    assert len(untrained) == len(TEXTS) and untrained[0].score is None


def test_contained_items_match_brute_force(spark, docs, no_docs):
    item = " ".join(TEXTS[33][1].split()[25:60])
    items = spark.createDataFrame([(1, item.upper()), (2, "too short"), (3, None), (None, item), (4, item + " more x y")], "item_id bigint, text string")

    def shingles(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = {
        (i, r.item_id) for i, text in TEXTS for r in items.collect() if None not in (i, r.item_id) and shingles(r.text)
        and len(shingles(r.text) & shingles(text)) >= 0.8 * len(shingles(r.text))
    }
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert found == want and (33, 1) in want
    assert decontamination.clean_documents(docs, items).count() == len(TEXTS) - len({i for i, _ in want})
    assert decontamination.contained_items(no_docs, items).count() == 0


def test_mix_meets_targets(docs, no_docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(TEXTS)
    taken, target, largest = Counter(), {}, Counter()
    for r in rows:
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
        largest[r.source_size] = max(largest[r.source_size], r.size)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert mixing.mix(no_docs).count() == 0
    assert mixing.mixed_documents(docs).columns == [*docs.columns, "taken"]


def test_archives_return_every_page(spark, scratch):
    # Made-up pages; one holds the archive's own record marker, one needs several segments.
    html = ["<p>a</p>", "<p>a</p>", None, "", "x WARC/1.1\r\nWARC-Type: y\r\n\r\n z", "é" * 5000, "<p>b</p>"]
    pages = spark.createDataFrame([(i, f"http://e.x/é {i}", h, "x") for i, h in enumerate(html)], "page_id bigint, url string, html string, sha string")
    web_archives.write_archives(pages, f"{scratch}/archives", segment_bytes=700)
    found = {r.page_id: r for r in web_archives.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(found) == len(html) and all(r.complete for r in found.values())
    for i, text in enumerate(html):
        data, r = as_bytes(text), found[i]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload_bytes == len(data)
        assert r.refers_to == {1: 0, 3: 2}.get(i)
        assert r.payload is None if i in (1, 3) else bytes(r.payload) == data


def test_revisits_refer_to_records_that_exist(spark, scratch):
    # Made-up pages; page 3 comes twice, once in several segments, as does the page without an id.
    html = [(3, "<p>a</p>"), (3, "<p>a</p>"), (4, "<p>a</p>"), (5, "<p>a</p>"), (None, "b" * 900), (None, "b" * 900), (3, "c")]
    pages = spark.createDataFrame([(i, "http://e.x", h) for i, h in html], "page_id bigint, url string, html string")
    web_archives.write_archives(pages, f"{scratch}/archives", segment_bytes=700)
    text = "".join(gzip.open(path).read().decode() for path in glob.glob(f"{scratch}/archives/*.gz"))
    ids = re.findall("WARC-Record-ID: (.*)\r", text)
    links = re.findall("WARC-Refers-To: (.*)\r", text)
    assert len(set(ids)) == len(ids) > len(html) and len(links) == 2 and set(links) <= set(ids)
    found = web_archives.read_archives(spark, f"{scratch}/archives").collect()
    assert sorted((r.page_id or 0, r.refers_to or 0) for r in found) == [(0, 0), (0, 0), (3, 0), (3, 0), (3, 0), (4, 3), (5, 3)]
    assert all(r.complete for r in found)


def test_archive_of_another_writer(spark, scratch):
    """A made-up WARC 1.0 file with a description, a request and three pages."""
    def record(kind, number, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nContent-Length: {len(block)}"
        return f"{head}\r\n\r\n{block}\r\n\r\n"

    bodies = ["<p>one</p>", "", "<p>three</p>\r\n\r\n"]
    records = [record("warcinfo", 8, "software: x\r\n"), record("request", 9, "GET / HTTP/1.1\r\n\r\n")]
    records += [record("response", i, f"HTTP/1.1 200 OK\r\nServer: y\r\n\r\n{body}") for i, body in enumerate(bodies)]
    path = f"{scratch}/other.warc"
    with open(path, "w", newline="") as file:
        file.write("".join(records))
    found = web_archives.read_archives(spark, path).orderBy("record_id").collect()
    assert [(r.record_id, bytes(r.payload).decode()) for r in found] == [(f"<urn:uuid:{i}>", b) for i, b in enumerate(bodies)]


def test_quality_rules(spark, docs, no_docs):
    assert quality_rules.repeated_words(b"a b c a b c d".split()) == 6
    rng = random.Random(1)
    good = [(i, sentence(rng, 100), 1) for i in range(150)]
    bad = [(i, sentence(rng, 100).replace(" ", "*** "), 0) for i in range(150, 180)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judged(rows, rows.where("doc_id % 2 = 0")).collect()}
    assert sum(kept[i] for i, _, _ in good) >= 147 and not any(kept[i] for i, _, _ in bad)
    no_labels = rows.limit(0)
    assert all(r.kept != r.base_failed for r in quality_rules.judged(docs, no_labels).collect())
    assert quality_rules.judged(no_docs, rows).count() == 0


def test_quality_limit_counts_every_labelled_row(spark):
    """25,000 made-up rows of counts, more than a sample would hold: one of four odd kinds is bad throughout."""
    kinds = spark.range(25_000).selectExpr("id as doc_id", "if(id % 100 = 0, 1 + id div 100 % 4, 0) as kind")
    counted = kinds.selectExpr(
        "doc_id", "100L as n_words", "1000L as word_chars", "kind * 20 as n_symbols", "0L as n_dup_lines", "0L as n_repeat_words", "0L as n_upper"
    )
    forest, _ = quality_rules.fitted(counted, kinds.selectExpr("doc_id", "int(kind != 4) as quality"))
    assert forest.scale == forest._unsplit(25_000)


def test_languages_are_told_apart(spark, docs, no_docs):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 40, "abcdefg" if i % 2 else "efghijk"), "xx" if i % 2 else "yy") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    models = language_ppm.trained(frame.where("doc_id < 100"))
    found = {r.doc_id: r.lang_pred for r in language_ppm.identify(frame, models).collect()}
    assert sum(found[i] == lang for i, _, lang in rows[100:]) >= 98
    others = {r.doc_id: (r.lang_pred, r.score) for r in language_ppm.identify(docs, models).collect()}
    assert all(others[i] == ("und", 0.0) for i in (35, 36, 37, 43))
    assert {r.lang_pred for r in language_ppm.identify(docs, language_ppm.trained(no_docs)).collect()} == {"und"}


def test_languages_of_many_byte_values_differ_in_rare_bytes():
    rng = random.Random(8)
    common = "".join(map(chr, range(0x100, 0x200)))
    counts = Counter()
    for lang in "xy":
        text = language_ppm.PADDING + f"{sentence(rng, 3000, common)} {lang} {lang} {lang} ".encode()
        counts.update((lang, int.from_bytes(text[i : i + 4], "big")) for i in range(len(text) - 3))
    models = language_ppm.PpmModels(pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "code", "n"]))
    assert [models.predict(text)[0] for text in (b"x x x", b"y y y")] == ["x", "y"]
    for before in (b"", b"x ", "\u0100".encode(), b"~~~"):
        every = [models.code_lengths(before + bytes([b])) - models.code_lengths(before) for b in range(256) if not 65 <= b <= 90]
        # Capitals are read as small letters, so their own share stays unused.
        assert all(0.85 < total <= 1.0001 for total in sum(2.0**-bits for bits in every))


def test_notices_with_edits_are_found(spark, docs, no_docs):
    rows = [
        (1, "Released undr the MIT License."), (2, "CC-BY, cc by"), (3, None), (4, "All rights reserved all RIGHTS reserved"),
        (5, "accc by"), (6, "Licensed under the Apache Licence, Version 2.0"),
    ]
    found = {r.doc_id: r for r in license_notices.scan_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (found[1].labels, found[1].n_base, found[1].matches[0].edits) == ("mit", 0, 1) and 0 < found[1].score < 1
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].base_labels) == (2, 0, 2, "cc-by")
    assert (found[3].n_words, found[3].labels, found[3].score) == (0, "", 0.0)
    assert (found[4].n_base, found[4].last_word) == (2, 3)
    assert found[5].n_base == 0 and found[6].labels == "apache-2.0"
    assert license_notices.scan_notices(no_docs).count() == 0


def test_adjoining_notices_are_all_found():
    # Made-up text; the misspelt notice is deliberate.
    words = b"released undr the mit license released under the mit license"
    found = license_notices.NoticeSearch().find(words)
    assert [(m["first_word"], m["last_word"], m["edits"]) for m in found] == [(0, 4, 1), (5, 9, 0)]


def test_piece_counts_match_a_unigram_tokenizer(docs, no_docs):
    from tokenizers import Tokenizer, models

    rng = random.Random(4)
    pieces = {f"{start}{sentence(rng, 1)[:n]}": -rng.uniform(2, 9) for n in (1, 2, 3) for start in ("▁", "") for _ in range(40)}
    pieces |= {c: -12.0 - i / 100 for i, c in enumerate("▁abcdefghij")}
    tokenizer = Tokenizer(models.Unigram([*pieces.items()], None, False))
    words = {w for w in sentence(rng, 2000).split()}
    counts = piece_counts.count_pieces([f"▁{w}".encode() for w in words], {p.encode(): s for p, s in pieces.items()})
    assert {w: len(tokenizer.encode(f"▁{w}").ids) for w in words} == {w: counts[f"▁{w}".encode()] for w in words}
    found = {r.doc_id: r for r in piece_counts.token_counts(docs, {b"ab": -1.0}).collect()}
    assert found[35].n_tokens == 0 and found[40].n_tokens == 400 * 4
    assert piece_counts.token_counts(no_docs, {}).count() == 0
