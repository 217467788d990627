"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Equal sets are one class from the start. Two different sets that link must share one of the
first fifth of their shingles, in any order common to all sets; the order here puts shingles
known to be frequent last. So only sets that share such a shingle are compared:

1. Sets that share a leading shingle form a list. A signature tree joins each list: its nodes
   hold the OR of their sets' token bitmaps and the range of their sizes, and a dual traversal
   drops every pair of nodes whose largest possible overlap is too small. The pairs left connect
   sets into groups, which hold every true link.
2. The texts of each group meet in one task, or in several if the group is large. The same
   tree finds their candidate pairs again, now confirmed by the exact overlap.

The traversal also skips nodes whose sets are all connected already, so a group of n near copies
gives n - 1 links, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, batch_of, map_batches, mix64, most_frequent, text_bytes
from ledgerflow.operators.components import star_edges
from ledgerflow.session import broadcast_if_small, cut_lineage

SHINGLE_WORDS = 5
# A shingle is noted as frequent if a task meets it in at least so many sets. The list only
# sets the order of shingles, so its limit costs time, never links.
FREQUENT_IN_TASK = 3
FREQUENT_SHINGLES = 500_000
# Sets of one group that a task holds; larger groups are joined block by block.
BLOCK_SETS = 4_096
# Leading shingles that one task brings into lists, about.
SHINGLES_PER_BUCKET = 250_000
# Column added to the documents on their way.
_KEY = "_row_key"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = mix64(np.arange(1, 257))
_LETTER[65:91] = _LETTER[97:123]
_BASE = 0x9E3779B97F4A7C15
_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64, from a table that grows as longer texts come."""
    if len(_power_tables.get(base, ())) < n:
        table = np.full(max(1 << 16, 2 * n), base, np.uint64)
        table[0] = 1
        _power_tables[base] = np.multiply.accumulate(table)
    return _power_tables[base][:n]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values, by a sort, which is several times faster here than np.unique."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles; shorter texts have one in all."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    start, end = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its letters: a difference of running sums, shifted to power 0.
    letters = _LETTER.take(data, mode="wrap")
    letters *= _powers(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters, out=sums[1:])
    words = mix64((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[start])
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    hashes = words[:n].copy()
    for i in range(1, size):
        hashes *= np.uint64(_BASE)
        hashes += words[i : n + i]
    return distinct(mix64(hashes))


def similar(shared: int, a: int, b: int) -> bool:
    """Whether sets of a and b shingles with shared common ones (or at most so many) link."""
    return 100 * shared >= 80 * (a + b - shared)


def signature(hashes: np.ndarray) -> int:
    """A bitmap of the set with at least two bits for each of its shingles."""
    width = 64 << max(0, int(len(hashes) // 32).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(hashes % np.uint64(width)).astype(np.int64)] = 1
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little") | 1 << width


def _folded(bitmap: int, width: int) -> int:
    """The bitmap at a smaller width (its highest bit marks the present width)."""
    now = bitmap.bit_length() - 1
    bitmap ^= 1 << now
    while now > width:
        now //= 2
        bitmap = (bitmap & ((1 << now) - 1)) | bitmap >> now
    return bitmap


class Forest:
    """Sets connected so far, and the links that connected them."""

    def __init__(self, n: int):
        self.parent = list(range(n))
        self.links: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def link(self, a: int, b: int) -> None:
        self.parent[self.root(a)] = self.root(b)
        self.links.append((a, b))


class SignatureTree:
    """Joins some sets with each other, adding the links still needed to connect them to a forest."""

    def __init__(self, members: list[int], sizes: list[int], bitmaps: list[int], forest: Forest, confirm):
        """members: places in the other lists; confirm: tells if two sets whose bound allows it do link."""
        self.order = sorted(members, key=sizes.__getitem__)
        self.sizes, self.forest, self.confirm, self._root = sizes, forest, confirm, forest.root
        width = min(bitmaps[i].bit_length() for i in members) - 1
        self.bitmaps = {i: _folded(bitmaps[i], width) for i in members}

    def _node(self, low: int, high: int) -> list:
        """[bitmap, smallest size, largest size, most shingles that share bits, halves, set, whole]"""
        if high - low == 1:
            i = self.order[low]
            size = self.sizes[i]
            return [self.bitmaps[i], size, size, size - self.bitmaps[i].bit_count(), (), i, True]
        halves = self._node(low, (low + high) // 2), self._node((low + high) // 2, high)
        a, b = halves
        return [a[0] | b[0], a[1], b[2], max(a[3], b[3]), halves, a[5], False]

    def _whole(self, node: list) -> bool:
        """Whether all sets below the node are connected; once true it stays so."""
        if not node[6]:
            a, b = node[4]
            node[6] = self._whole(a) and self._whole(b) and self._root(a[5]) == self._root(b[5])
        return node[6]

    def _inner(self, node: list) -> None:
        if node[4]:
            a, b = node[4]
            self._inner(a)
            self._inner(b)
            self._pair(a, b)

    def _pair(self, a: list, b: list) -> None:
        if 100 * a[2] < 80 * b[1] or 100 * b[2] < 80 * a[1]:
            return
        most = min((a[0] & b[0]).bit_count() + min(a[3], b[3]), a[2], b[2])
        if not similar(most, a[1], b[1]):
            return
        if self._whole(a) and self._whole(b) and self._root(a[5]) == self._root(b[5]):
            return
        if not a[4] and not b[4]:
            if self.confirm(a[5], b[5]):
                self.forest.link(a[5], b[5])
            return
        if not b[4] or (a[4] and a[2] - a[1] >= b[2] - b[1]):
            a, b = b, a
        for half in b[4]:
            self._pair(a, half)

    def join(self) -> None:
        self._inner(self._node(0, len(self.order)))


def linked(lists: Iterable[list[int]], sizes: list[int], bitmaps: list[int], confirm=lambda a, b: True) -> list[tuple[int, int]]:
    """Links that connect all sets that share a list and may link, by place in sizes and bitmaps."""
    forest = Forest(len(sizes))
    # Linked sizes differ by a quarter at most, so they lie in one band or in two that adjoin.
    bands = [int(math.log(size, 1.25)) for size in sizes]
    for members in lists:
        by_band: dict[int, list[int]] = {}
        for i in members:
            by_band.setdefault(bands[i], []).append(i)
        for band, own in by_band.items():
            near = own + by_band.get(band + 1, [])
            if len(near) > 1:
                SignatureTree(near, sizes, bitmaps, forest, confirm).join()
    return forest.links


def shared_shingles(sets: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles in order, number of sets) of all shingles that occur in at least ``least`` sets.

    The hashes are counted by ranges, so that only a part of them is copied at a time.
    """
    bounds = np.arange(1, 8, dtype=np.uint64) << np.uint64(61)
    cuts = [np.searchsorted(s, bounds) for s in sets]
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for i in range(8):
        parts = [s[c[i - 1] if i else 0 : c[i] if i < 7 else len(s)] for s, c in zip(sets, cuts)]
        hashes = np.concatenate([*parts, np.zeros(0, np.uint64)])
        hashes.sort()
        start = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        counts = np.diff(np.append(start, len(hashes)))
        often = counts >= least
        found.append((hashes[start[often]], counts[often]))
    values, counts = zip(*found)
    return np.concatenate(values), np.concatenate(counts)


def _frequency(hashes: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each hash that is frequent, 0 for others."""
    if not len(frequent):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, counts[at], 0)


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(shingles in order, number of sets) of at most FREQUENT_SHINGLES frequent shingles."""

    def count(batches: Batches) -> Batches:
        for batch in batches:
            sets = {hash(s.tobytes()): s for s in (shingles(t.as_py()) for t in batch.column(0))}
            values, counts = shared_shingles(list(sets.values()), FREQUENT_IN_TASK)
            yield batch_of(shingle=values.view(np.int64), n=counts)

    rows = map_batches(texts.select("text"), count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = most_frequent(rows, FREQUENT_SHINGLES).toArrow()
    values, counts = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(values)
    return values[order], counts[order]


SETS = "doc_id bigint, set_id bigint, n_shingles bigint, leading array<bigint>, bitmap binary"


def shingle_sets(texts: DataFrame) -> DataFrame:
    """(doc_id, set_id, n_shingles, leading, bitmap) of each row of texts (doc_id, text as bytes)."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts))

    def describe(batches: Batches) -> Batches:
        frequent, counts = shared.value
        for batch in batches:
            ids, sizes, leading, bitmaps = [], [], [], []
            for text in batch.column(1):
                hashes = shingles(text.as_py())
                n = len(hashes)
                # Weighted by place, so that the sum depends on the whole sorted set.
                weights = mix64(np.arange(1, n + 1, dtype=np.uint64))
                ids.append(int(mix64((hashes * (weights | np.uint64(1))).sum(keepdims=True)).view(np.int64)[0]))
                sizes.append(n)
                leading.append(_leading(hashes, _frequency(hashes, frequent, counts)).view(np.int64))
                bitmap = signature(hashes)
                bitmaps.append(bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little"))
            yield batch_of(
                doc_id=batch.column(0), set_id=pa.array(ids, pa.int64()), n_shingles=pa.array(sizes, pa.int64()),
                leading=pa.array(leading, pa.list_(pa.int64())), bitmap=pa.array(bitmaps, pa.binary()),
            )

    return map_batches(texts.select("doc_id", "text"), describe, SETS)


def _lists(table: pa.Table) -> pa.Table:
    """Lists of the sets that share a leading shingle; equal lists are given once."""
    shingle, sets = table["shingle"].to_numpy(), table["set_id"].to_numpy()
    order = np.lexsort((sets, shingle))
    shingle, sets = shingle[order], sets[order]
    start = np.flatnonzero(np.diff(shingle, prepend=shingle[0] - 1 if len(shingle) else 0))
    length = np.diff(np.append(start, len(shingle)))
    mixed = mix64(sets.view(np.uint64))
    name = mix64(np.add.reduceat(mixed, start) + length.astype(np.uint64)).view(np.int64)
    _, chosen = np.unique(np.where(length > 1, name, 0), return_index=True)
    chosen = chosen[length[chosen] > 1]
    places = np.concatenate([np.arange(s, s + n) for s, n in zip(start[chosen], length[chosen])] or [start[:0]])
    return pa.table({"list": np.repeat(name[chosen], length[chosen]), "set_id": sets[places]})


def _stars(sets: list[int], links: list[tuple[int, int]]) -> pa.Table:
    """Pairs of each linked set and the smallest id it is connected to.

    They connect the same sets as the links, in one step, so that few rounds are left to join
    what several tasks found.
    """
    forest = Forest(len(sets))
    for a, b in links:
        forest.link(a, b)
    roots = {i: forest.root(i) for link in links for i in link}
    smallest: dict[int, int] = {}
    for i, root in roots.items():
        smallest[root] = min(sets[i], smallest.get(root, sets[i]))
    pairs = [(smallest[root], sets[i]) for i, root in roots.items() if sets[i] != smallest[root]]
    return pa.table({
        "name_a": pa.array([a for a, _ in pairs], pa.int64()), "name_b": pa.array([b for _, b in pairs], pa.int64())
    })


def _candidates(table: pa.Table) -> pa.Table:
    place: dict[int, int] = {}
    sizes, bitmaps, lists = [], [], {}
    for name, set_id, size, bitmap in zip(*(table[c].to_pylist() for c in ("list", "set_id", "n_shingles", "bitmap"))):
        if set_id not in place:
            place[set_id] = len(place)
            sizes.append(size)
            bitmaps.append(int.from_bytes(bitmap, "little"))
        lists.setdefault(name, []).append(place[set_id])
    return _stars(list(place), linked(lists.values(), sizes, bitmaps))


def _leading(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, so many that linked sets have one in common.

    known: how frequent each shingle is, by a count that is the same for all sets compared.
    """
    n = len(hashes)
    # Linked sets share at least 80% of either.
    return hashes[np.lexsort((hashes, known))[: n - (4 * n + 4) // 5 + 1 if n else 0]]


def _confirmed(table: pa.Table) -> pa.Table:
    hashes = [shingles(text.as_py()) for text in table["text"]]
    sizes = [len(h) for h in hashes]
    # Frequencies within the group are exact, so fewer sets share a leading shingle here.
    shared = shared_shingles(hashes, 2)
    leading = [_leading(h, _frequency(h, *shared)) for h in hashes]
    shingle, member = np.concatenate(leading), np.repeat(np.arange(len(hashes)), [len(x) for x in leading])
    order = np.argsort(shingle, kind="stable")
    start = np.flatnonzero(np.diff(shingle[order]) != 0) + 1
    lists = {tuple(x.tolist()) for x in np.split(member[order], start) if len(x) > 1}
    different: set[tuple[int, int]] = set()

    def confirm(a: int, b: int) -> bool:
        if (a, b) in different or (b, a) in different:
            return False
        both = np.sort(np.concatenate([hashes[a], hashes[b]]))
        if similar(int((both[1:] == both[:-1]).sum()), sizes[a], sizes[b]):
            return True
        different.add((a, b))
        return False

    return _stars(table["set_id"].to_pylist(), linked(sorted(lists), sizes, [signature(h) for h in hashes], confirm))


PAIR = "name_a bigint, name_b bigint"


def _linked_sets(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (name_a, name_b) that connect all classes (set_id, first_doc, ...) that belong together."""
    leading = classes.select("set_id", F.explode("leading").alias("shingle"))
    n_leading = classes.agg(F.coalesce(F.sum(F.size("leading")), F.lit(0))).first()[0]
    buckets = max(n_leading // SHINGLES_PER_BUCKET, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4)
    lists = (
        leading.groupBy(F.pmod("shingle", F.lit(buckets)).alias("bucket"))
        .applyInArrow(_lists, "list bigint, set_id bigint").distinct()
    )
    candidates = (
        lists.join(classes.select("set_id", "n_shingles", "bitmap"), "set_id")
        .groupBy(F.pmod("list", F.lit(buckets)).alias("bucket"))
        .applyInArrow(_candidates, PAIR)
    )
    stars = star_edges(candidates).select(F.col("hi").alias("set_id"), F.col("lo").alias("group"))
    members = stars.unionByName(stars.select(F.col("group").alias("set_id"), "group").distinct())
    blocks = stars.groupBy("group").agg(F.ceil((F.count(F.lit(1)) + 1) / BLOCK_SETS).cast("int").alias("blocks"))
    chosen = members.join(blocks, "group").join(classes.select("set_id", "first_doc"), "set_id")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    # Block i of a group meets every block of it in one task each.
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(block, other), F.greatest(block, other))
    )
    chosen = cut_lineage(chosen.select("set_id", "group", "first_doc", others.alias("tasks")))
    return (
        texts.join(broadcast_if_small(chosen), F.col("doc_id") == F.col("first_doc"))
        .select("group", "set_id", "text", F.explode("tasks").alias("task"))
        .groupBy("group", "task").applyInArrow(_confirmed, PAIR)
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs.

    component_id is the smallest id that a chain of links reaches, the row's own included. Rows
    without a word link with nothing. Ids are expected to be distinct; a row without an id
    takes part under its text's class.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sets = cut_lineage(shingle_sets(texts))
    classes = cut_lineage(
        sets.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min_by(F.struct("doc_id", "n_shingles", "leading", "bitmap"), "doc_id").alias("c"), F.min("doc_id").alias("first_doc"))
        .where("first_doc is not null").select("set_id", "first_doc", "c.n_shingles", "c.leading", "c.bitmap")
    )
    stars = star_edges(_linked_sets(texts, classes)).select(F.col("hi").alias("set_id"), F.col("lo").alias("root"))
    rooted = classes.select("set_id", "first_doc").join(stars, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    firsts = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    labels = rooted.join(firsts, "root").select("set_id", "component_id")
    wordless = F.col("n_shingles") == 0
    return sets.select("doc_id", "set_id", "n_shingles").join(labels, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(wordless, F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of similar documents: one of the smallest id, or of none if no row has an id.

    Rows are told apart by a hash of id and text, so rows without an id and repeated rows
    count as members of their group like all others. Rows without a word are all kept.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("key"), "doc_id", "text")
    found = similar_documents(keyed.select(F.col("key").alias("doc_id"), "text")).where("n_shingles > 0")
    members = found.groupBy(F.col("doc_id").alias("key"), "component_id").agg(F.count(F.lit(1)).alias("rows"))
    ids = keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    members = cut_lineage(members.join(ids, "key"))
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    first = members.groupBy("component_id").agg(smallest.alias("first")).select(F.col("first.key").alias("key"), F.lit(True).alias("first"))
    others = cut_lineage(members.join(first, "key", "left").where("first is null or rows > 1").select("key", "first"))
    repeated = broadcast_if_small(others.where("first").select("key"))
    once = docs.withColumn(_KEY, key).join(repeated, F.col(_KEY) == F.col("key"), "left_semi").dropDuplicates([_KEY])
    return docs.join(broadcast_if_small(others), key == F.col("key"), "left_anti").unionByName(once.drop(_KEY))


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Similar documents of the documents table."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
