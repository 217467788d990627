"""Language-model scores from Brown's class-based bigrams.

    P(word | previous word) = P(class of word | class of previous word) * P(word | class)

Classes come from exchange clustering, in which words move to the class that gains the
training texts the most likelihood. It has two steps:

1. Units move one after another until nothing moves. Units are the most frequent words and,
   for all others, their endings, so this step's table has a fixed size.
2. Every training word moves by itself, all at once: Spark counts the classes before each
   word, and the word joins the class whose words follow the same ones. A round never lowers
   the likelihood. The classes before are then updated, and the step is repeated.

As a previous word, a frequent word (a table of fixed size) has its class of the repetition
before, and any other word that of its ending, so that texts can be read without a lookup.
Words that the training texts lack also take the class of their ending.

Texts are split into words twice: to count the words, and to look them up. What was found is
kept in a table, which all later steps read.

Word counts cover all training texts. Frequent words are scored where the text is read. The
rest is joined with the table of all words, by words that are all rare, so no key is hot.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, batch_of, hashed_fold, map_batches, most_frequent, text_bytes
from ledgerflow.session import cut_lineage, work_path

TRAINING_FOLDS = 10
CLASSES = 64
UNIT_WORDS = 512
ENDINGS = 512
ENDING_BYTES = 3
FREQUENT_WORDS = 100_000
ADDED = 0.1
# Weight of the classes' overall shares in the transitions from a class.
TRANSITION_PRIOR = 10.0
# Ends a text; no word holds a space.
END = b" "
# How often step 2 is done, and its rounds each time.
REPETITIONS = 2
ROUNDS = 5
# Distinct words that a task holds before it passes them on.
HELD = 1_000_000
# Bytes of texts, or of their words' places, that are worked on at once, beside one longer text.
TOGETHER = 500_000


def tokens(text: bytes) -> list[bytes]:
    words = text.lower().split()
    words.append(END)
    return words


def slices(batches: Batches, column: int) -> Batches:
    """The batches in slices that hold about TOGETHER bytes in the given column."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // TOGETHER)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all rows of docs (text as bytes); every text adds one END."""

    def count(batches: Batches) -> Batches:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(tokens(text.as_py()))
                if len(held) > HELD:
                    yield batch_of(word=list(held), n=list(held.values()))
                    held.clear()
        yield batch_of(word=pa.array(list(held), pa.binary()), n=pa.array(list(held.values()), pa.int64()))

    return map_batches(docs.select("text"), count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon:
    """The frequent words with their counts, and every word's unit.

    A word's place is its number among the frequent words; any other word has -1 - its unit. Tables
    by place end with the units in reverse, where these negative numbers find them.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray):
        """words in descending order of their counts."""
        self.index = {word: i for i, word in enumerate(words)}
        self.counts = counts.astype(float)
        own = np.arange(min(UNIT_WORDS, len(words)))
        rest = [self.ending(word) for word in words[len(own) :]]
        self.unit_of = np.concatenate([own, np.array(rest, np.int64), np.arange(UNIT_WORDS + ENDINGS)[::-1]])

    @staticmethod
    def ending(word: bytes) -> int:
        return UNIT_WORDS + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS

    def places(self, words: list[bytes]) -> np.ndarray:
        get = self.index.get
        places = np.fromiter(map(get, words, repeat(-1)), np.int32, len(words))
        for i in np.flatnonzero(places < 0).tolist():
            places[i] = -1 - self.ending(words[i])
        return places

    def units(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place and its unit."""
        places = self.places(words)
        return places, self.unit_of[places]


def frequent_words(counts: DataFrame) -> Lexicon:
    # At most FREQUENT_WORDS rows.
    frequent = most_frequent(counts, FREQUENT_WORDS).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return Lexicon(frequent["word"].to_pylist(), frequent["n"].to_numpy())


def looked_up(docs: DataFrame, words) -> DataFrame:
    """docs with (places, others) instead of text (as bytes); unchanged if it has them already.

    words: a broadcast lexicon or histories.
    places: the place of each token, four bytes each; others: the tokens that are not frequent
    words, in their order, each with a line feed after it.
    """
    if "places" in docs.columns:
        return docs
    kept = [(name, kind) for name, kind in docs.dtypes if name != "text"]
    names = [name for name, _ in kept]

    def find(batches: Batches) -> Batches:
        for batch in slices(batches, 0):
            parts = [tokens(text) for text in batch.column(0).to_pylist()]
            held = [word for part in parts for word in part]
            places, ends = words.value.places(held), np.cumsum([0, *map(len, parts)])
            other = np.flatnonzero(places < 0)
            others, cuts = [held[i] for i in other.tolist()], np.searchsorted(other, ends).tolist()
            found = [places[a:b].tobytes() for a, b in pairwise(ends.tolist())]
            lines = [b"\n".join([*others[a:b], b""]) for a, b in pairwise(cuts)]
            columns = [*batch.columns[1:], pa.array(found, pa.binary()), pa.array(lines, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "places", "others"])

    schema = ", ".join([*(f"{name} {kind}" for name, kind in kept), "places binary", "others binary"])
    return map_batches(docs.select("text", *names), find, schema)


def places_in(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def words_in(column: pa.Array) -> list[bytes]:
    return b"".join(column.to_pylist()).split(b"\n")[:-1]


def unit_pairs(docs: DataFrame, lexicon) -> DataFrame:
    """(pair, n): how often unit pair // U is followed by unit pair % U, U being all units."""
    size = UNIT_WORDS + ENDINGS

    def count(batches: Batches) -> Batches:
        total, end = np.zeros(size * size, np.int64), lexicon.value.units([END])[1]
        for batch in slices(batches, 0):
            units = lexicon.value.unit_of[places_in(batch.column(0))]
            before = np.concatenate([end, units[:-1]])[: len(units)]
            np.add.at(total, before * size + units, 1)
        pairs = np.flatnonzero(total)
        yield batch_of(pair=pairs, n=total[pairs])

    return map_batches(looked_up(docs, lexicon).select("places"), count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 20) -> np.ndarray:
    """The class of each unit, from the matrix of how often units follow each other.

    Raises the likelihood of the class bigram model with every move; ends when a round
    moves nothing, or after the given number of rounds.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(float)
    weight = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-weight, kind="stable")
    order = order[weight[order] > 0]
    member = np.zeros(len(pairs), np.int64)
    member[order] = np.arange(len(order)) % classes
    one_hot = np.eye(classes)[member]
    between = one_hot.T @ pairs @ one_hot
    every = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for unit in order:
            own, itself = member[unit], pairs[unit, unit]
            after = np.bincount(member, pairs[unit], classes)
            before = np.bincount(member, pairs[:, unit], classes)
            after[own] -= itself
            before[own] -= itself
            between[own] -= after
            between[:, own] -= before
            between[own, own] -= itself
            gain = (f(between + after) - f(between)).sum(1) + (f(between.T + before) - f(between.T)).sum(1)
            corner = between[every, every]
            gain += f(corner + after + before + itself) + f(corner) - f(corner + after) - f(corner + before)
            out, into = between.sum(1), between.sum(0)
            gain -= f(out + after.sum() + itself) - f(out) + f(into + before.sum() + itself) - f(into)
            best = int(np.argmax(gain))
            if gain[best] <= gain[own] + 1e-6:
                best = own
            between[best] += after
            between[:, best] += before
            between[best, best] += itself
            member[unit] = best
            moved += best != own
        if not moved:
            break
    return member


class Histories:
    """The class that each word has as a previous word."""

    def __init__(self, lexicon: Lexicon, member: np.ndarray, frequent: np.ndarray):
        """member: the class of each unit; frequent: that of each frequent word."""
        self.lexicon, self.member = lexicon, member
        self.classes = np.concatenate([frequent, member[::-1]])
        self.end = self.classes[lexicon.places([END])]

    def places(self, words: list[bytes]) -> np.ndarray:
        return self.lexicon.places(words)

    def before(self, places: np.ndarray) -> np.ndarray:
        """The class before each word of whole texts in a row, given the words' places."""
        return np.concatenate([self.end, self.classes[places[:-1]]])[: len(places)]

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's place, its unit and the class before it."""
        places, units = self.lexicon.units(words)
        return places, units, self.before(places)


def words_with_classes_before(docs: DataFrame, histories) -> DataFrame:
    """(word, n, classes, counts): how often each word occurs, and after which classes.

    Tasks count frequent words on their own first, so each brings a class once a task.
    """

    def count(batches: Batches) -> Batches:
        known = histories.value.lexicon.index
        total = np.zeros(len(known) * CLASSES, np.int64)
        for batch in slices(batches, 0):
            places = places_in(batch.column(0))
            before, seen = histories.value.before(places), places >= 0
            np.add.at(total, places[seen].astype(np.int64) * CLASSES + before[seen], 1)
            rare = before[~seen]
            yield batch_of(word=pa.array(words_in(batch.column(1)), pa.binary()), c=rare.astype(np.int32), n=np.ones(len(rare), np.int64))
        found, names = np.flatnonzero(total), pa.array(list(known), pa.binary())
        for part in np.array_split(found, len(found) // 100_000 + 1):
            yield batch_of(word=names.take(pa.array(part // CLASSES)), c=(part % CLASSES).astype(np.int32), n=total[part])

    found = looked_up(docs, histories).select("places", "others")
    parts = map_batches(found, count, "word binary, c int, n bigint").repartition("word")
    pairs = parts.groupBy("word", "c").agg(F.sum("n").alias("n"))
    entries = pairs.groupBy("word").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("c", "n"))).alias("entries"))
    return entries.select("word", "n", F.col("entries.c").alias("classes"), F.col("entries.n").alias("counts"))


def best_classes(classes: pa.ListArray, counts: pa.ListArray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of each word, and for each of its entries the class before and the count.

    follow[a, b]: how often a word of class b follows one of class a. A word joins the class b
    under which the classes before it are likeliest; of equal ones, the first.
    """
    shares = (follow.sum(1, keepdims=True) + ADDED) / (follow.sum() + ADDED * CLASSES)
    likely = np.log((follow + ADDED * shares) / (follow.sum(0) + ADDED))
    before, n = classes.flatten().to_numpy(), counts.flatten().to_numpy()
    starts = classes.offsets.to_numpy()[:-1] - classes.offsets[0].as_py()
    gains = np.add.reduceat(n[:, None] * likely[before], starts) if len(starts) else np.zeros((0, CLASSES))
    return gains.argmax(1), before, n


def distinct_histories(words: DataFrame) -> DataFrame:
    """(classes, counts, words): words that follow the same classes equally often move as one.

    Most words are so rare that they share this with many others.
    """
    return words.groupBy("classes", "counts").agg(F.count(F.lit(1)).alias("words"))


def moved(histories: DataFrame, follow: np.ndarray) -> np.ndarray:
    """One round: follow after every word has joined its best class."""

    def count(batches: Batches) -> Batches:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                classes, counts, words = (batch.column(c).slice(i, 4096) for c in range(3))
                best, before, n = best_classes(classes, counts, follow)
                sizes = np.diff(classes.offsets.to_numpy())
                np.add.at(total, before * CLASSES + np.repeat(best, sizes), n * np.repeat(words.to_numpy(), sizes))
        pairs = np.flatnonzero(total)
        yield batch_of(pair=pairs, n=total[pairs])

    # At most one row for each pair of classes.
    sums = map_batches(histories.select("classes", "counts", "words"), count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    table, after = sums.toArrow(), np.zeros(CLASSES * CLASSES)
    after[table["pair"].to_numpy()] = table["n"].to_numpy()
    return after.reshape(CLASSES, CLASSES)


def with_classes(words: DataFrame, follow: np.ndarray) -> DataFrame:
    """(word, n, class) for every training word."""

    def choose(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                word, n, classes, counts = (batch.column(c).slice(i, 4096) for c in range(4))
                yield pa.RecordBatch.from_arrays([word, n, pa.array(best_classes(classes, counts, follow)[0], pa.int32())], ["word", "n", "class"])

    return map_batches(words.select("word", "n", "classes", "counts"), choose, "word binary, n bigint, class int")


class ClassBigrams:
    """Frozen model: log10 probabilities of class transitions and the words' share of a class."""

    def __init__(self, histories: Histories, frequent: np.ndarray, follow: np.ndarray, words: np.ndarray):
        """frequent: the class of each frequent word; words: distinct training words of each class."""
        self.histories, self.classes = histories, frequent
        share = (follow.sum(0) + ADDED) / (follow.sum() + ADDED * CLASSES)
        transition = (follow + TRANSITION_PRIOR * share) / (follow.sum(1, keepdims=True) + TRANSITION_PRIOR)
        # Each class keeps room for one unseen word.
        self.steps = np.log10(transition) - np.log10(follow.sum(0) + ADDED * (words + 1))
        self.log_counts = np.log10(histories.lexicon.counts + ADDED)

    def partial(self, places: np.ndarray, text: np.ndarray, texts: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """What frequent words add to each text, and the other words.

        text: the number of each word's text. Returns (number of frequent words, log10 of their
        counts, the model's other terms) by text, and (text, class before, class if unseen) of
        every other word.
        """
        before, seen = self.histories.before(places), places >= 0
        own, place = text[seen], places[seen]
        logs = np.bincount(own, self.log_counts[place], texts)
        terms = np.bincount(own, self.steps[before[seen], self.classes[place]], texts)
        return (np.bincount(own, minlength=texts), logs, terms), (text[~seen], before[~seen], self.histories.member[-1 - places[~seen]])


def trained(training: DataFrame, counts: DataFrame, lexicon: Lexicon | None = None) -> tuple[ClassBigrams, DataFrame]:
    """The model of the training texts, and (word, n, class) of all their words.

    training: text as bytes, or what looked_up made of it with the lexicon of counts.
    """
    lexicon = lexicon or frequent_words(counts)
    context, size = training.sparkSession.sparkContext, UNIT_WORDS + ENDINGS
    # At most one row for each pair of units.
    table = unit_pairs(training, context.broadcast(lexicon)).toArrow()
    pairs = np.zeros(size * size)
    pairs[table["pair"].to_numpy()] = table["n"].to_numpy()
    pairs = pairs.reshape(size, size)
    member = exchange_classes(pairs)
    one_hot = np.eye(CLASSES)[member]
    follow, classes = one_hot.T @ pairs @ one_hot, member[lexicon.unit_of[: len(lexicon.index)]]
    for _ in range(REPETITIONS):
        histories = Histories(lexicon, member, classes)
        words = cut_lineage(words_with_classes_before(training, context.broadcast(histories)))
        alike = cut_lineage(distinct_histories(words))
        for _ in range(ROUNDS):
            before, follow = follow, moved(alike, follow)
        classed = cut_lineage(with_classes(words, before))
        # The same words as above: all that occur as often as the rarest of them.
        least = int(lexicon.counts.min()) if lexicon.index else None
        found = classed.where(F.col("n") >= F.lit(least)).toArrow()
        place = {word: c for word, c in zip(found["word"].to_pylist(), found["class"].to_pylist())}
        classes = np.array([place[word] for word in lexicon.index], np.int64)
    sizes = classed.groupBy("class").count().toPandas()
    distinct = np.zeros(CLASSES)
    distinct[sizes["class"]] = sizes["count"]
    return ClassBigrams(histories, classes, follow, distinct), classed


SCORED = (
    "row bigint, doc_id bigint, n_tokens bigint, known bigint, logs double, terms double, "
    "word binary, before int, unseen int, n bigint"
)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(row, doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of docs.

    docs: (row, doc_id, text as bytes) with a distinct row number; training: (text as bytes).
    Both scores are log10 probabilities of the text with its end: base_score from single
    word counts, score from the class bigrams. Without training texts both are null.
    """
    asked = docs.select("row", "doc_id", "text", F.lit(False).alias("training"))
    return score_marked(asked.unionByName(training.select("text", F.lit(True).alias("training")), allowMissingColumns=True))


def score_marked(docs: DataFrame) -> DataFrame:
    """As score_texts, for texts that may be both asked for (row is not null) and learned from (training)."""
    spark, counts = docs.sparkSession, cut_lineage(word_counts(docs.where("training")))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    lexicon, path = frequent_words(counts), work_path(spark, "places")
    looked_up(docs, spark.sparkContext.broadcast(lexicon)).write.parquet(path, compression="zstd")
    places = spark.read.parquet(path)
    found, classed = trained(places.where("training"), counts, lexicon) if totals["words"] else (None, counts.withColumn("class", F.lit(0)))
    model = spark.sparkContext.broadcast(found)
    steps = found.steps if found else np.zeros((CLASSES, CLASSES))

    def scored(rows: pa.Array, ids: pa.Array, places: pa.Array, others: pa.Array) -> Batches:
        sizes = pc.binary_length(places).to_numpy(zero_copy_only=False) // 4
        text = np.repeat(np.arange(len(sizes)), sizes)
        if model.value is None:
            words, figures, rest = [], [np.zeros(len(sizes))] * 3, [np.zeros(0, np.int64)] * 3
        else:
            words, (figures, rest) = words_in(others), model.value.partial(places_in(places), text, len(sizes))
        rare, before, unseen = rest

        def batch(of: np.ndarray, words: list[bytes], figures, before, unseen, n: int) -> pa.RecordBatch:
            size, known, logs, terms = figures
            return batch_of(
                row=rows.take(pa.array(of)), doc_id=ids.take(pa.array(of)), n_tokens=size,
                known=known.astype(np.int64), logs=logs, terms=terms, word=pa.array(words, pa.binary()),
                before=before.astype(np.int32), unseen=unseen.astype(np.int32), n=np.full(len(of), n, np.int64),
            )

        # A text's own figures ride on a word that matches none, as it holds a space.
        every, none, zeros = np.arange(len(sizes)), np.zeros(len(sizes)), np.zeros(len(rare))
        yield batch(every, [b" %d" % row for row in rows.to_pylist()], (sizes.astype(np.int64), *figures), none, none, 0)
        yield batch(rare, words, (zeros.astype(np.int64), zeros, zeros, zeros), before, unseen, 1)

    def score(batches: Batches) -> Batches:
        for batch in slices(batches, 2):
            yield from scored(*batch.columns)

    partial = map_batches(places.where("row is not null").select("row", "doc_id", "places", "others"), score, SCORED)
    # One row for each pair of classes.
    step_rows = [(a, b, float(steps[a, b])) for a in range(CLASSES) for b in range(CLASSES)]
    step_table = F.broadcast(spark.createDataFrame(step_rows, "before int, class int, step double"))
    seen = F.coalesce("count", F.lit(0))
    sums = (
        partial.join(classed.withColumnsRenamed({"n": "count", "class": "own"}), "word", "left")
        .withColumn("class", F.coalesce("own", "unseen"))
        .join(step_table, ["before", "class"])
        .groupBy("row", "doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("known") + F.when(seen > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.col("logs") + F.col("n") * F.log10(seen + ADDED)).alias("logs"),
            F.sum(F.col("terms") + F.col("n") * F.col("step")).alias("terms"),
        )
    )
    trained_on = F.lit(totals["tokens"]).cast("long")
    everything = F.log10(trained_on + ADDED * (totals["words"] + 1))
    some = F.lit(totals["words"] > 0)
    return sums.select(
        "row", "doc_id", "n_tokens", "n_known", trained_on.alias("train_tokens"),
        F.when(some, F.col("logs") - F.col("n_tokens") * everything).alias("base_score"),
        F.when(some, F.col("logs") + F.col("terms")).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the documents table; a tenth of it is held out from training."""
    held_out = hashed_fold("doc_id", TRAINING_FOLDS) == 0
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text_bytes().alias("text"), (~held_out).alias("training")
    )
    return score_marked(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
