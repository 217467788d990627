"""Mine hard negatives for contrastive training, ranked by exact integer scores.

Every component x of a vector becomes floor(SCALE * x); a score is the inner product of two
such integer vectors. Floating-point products would round, so they are taken in a residue
number system: the matrices of remainders modulo a few small primes are multiplied in
float32, where every sum stays below 2**24 and is exact, and the Chinese remainder theorem
gives back the signed score.

1. Vectors are packed into blocks of BLOCK rows. Anchors are packed likewise, and every block
   of rows meets every block of anchors. Spark broadcasts the anchors if they are small and
   pairs up partitions otherwise.
2. Each task keeps the best rows of each anchor; a window over these gives its positives.
3. The same search among the rows of other labels, limited to a window of scores below each
   positive's, gives the hard negatives.

Vectors of unequal length count as padded with zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, batch_of, map_batches
from ledgerflow.session import work_path

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share of its positive.
MIN_PERCENT = 80

BLOCK_BITS = 10
BLOCK = 1 << BLOCK_BITS
# Pairs of a row and an anchor that one task scores, about.
PAIRS_PER_TASK = 100_000_000

PRIMES = (509, 503, 499, 491, 487, 479)
# So many products of two remainders of at most 254 add up to less than 2**24.
EXACT_TERMS = 256
# Scores must stay below this; the product of PRIMES is more than twice as large.
SCORE_LIMIT = 1 << 50


def _remainders(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders of least magnitude, in float32."""
    found = values % prime
    return np.where(found > prime // 2, found - prime, found).astype(np.float32)


def inner_products(a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """The exact matrix of inner products of the rows of a and b, all of magnitude below limit."""
    total, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        if modulus > 2 * limit:
            break
        left, right = _remainders(a, prime), _remainders(b, prime)
        found = np.zeros(total.shape, np.int64)
        for start in range(0, a.shape[1], EXACT_TERMS):
            part = slice(start, start + EXACT_TERMS)
            found += (left[:, part] @ right[:, part].T).astype(np.int64)
        # total is right modulo the primes so far; the added multiple makes it right for this one.
        total += (found - total) * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return np.where(total > modulus // 2, total - modulus, total)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix of floor(SCALE * x), short rows padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), int(lengths.max(initial=0))))
    found[np.arange(found.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return np.floor(SCALE * found)


def packed(rows: DataFrame, numbers: list[str]) -> DataFrame:
    """Blocks of at most BLOCK rows: the columns named in numbers and ``embedding``, as bytes.

    Rows of a block are in the order of the first number, except that its repeats stay together.
    """

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            for start in range(0, len(order), BLOCK):
                part = batch.take(pa.array(order[start : start + BLOCK]))
                values = _matrix(part.column("embedding"))
                yield batch_of(
                    **{name: [part.column(name).to_numpy().astype(np.int64).tobytes()] for name in numbers},
                    n_rows=[len(part)], width=[values.shape[1]], largest=[float(np.abs(values).max(initial=0))],
                    vectors=[values.astype(np.int64).tobytes()],
                )

    return map_batches(
        rows.select(*(F.col(name).cast("long") for name in numbers), F.col("embedding").cast("array<double>")), pack,
        ", ".join(f"{name} binary" for name in numbers) + ", n_rows bigint, width bigint, largest double, vectors binary",
    )


def _best(blocks: DataFrame, queries: DataFrame, keep: int, limit: int, same_label: bool) -> DataFrame:
    """The ``keep`` best rows of every query, with their rank.

    Columns: anchor_id, positive_id and positive_score of the query, rank, found_id, score.
    With same_label only rows of the anchor's label count, without the anchor. Otherwise only
    rows of other labels do, if they score between MIN_PERCENT of positive_score and all of it.
    """
    names = ["anchor_id", "anchor_label", "positive_id", "positive_score"]
    nothing = np.int64(-1) << 62

    def search(batches: Batches) -> Batches:
        best: dict[bytes, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            for i in range(len(batch)):
                block = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, labels, *query = (
                    np.frombuffer(block[name], np.int64) for name in ("vec_id", "label", *names)
                )
                rows = np.frombuffer(block["vectors"], np.int64).reshape(len(ids), -1)
                anchors = np.frombuffer(block["anchor_vectors"], np.int64).reshape(len(query[0]), -1)
                width = min(rows.shape[1], anchors.shape[1])
                # An anchor's queries are neighbours and share their scores.
                first = np.append(True, query[0][1:] != query[0][:-1])
                scores = inner_products(anchors[first, :width], rows[:, :width], limit)[np.cumsum(first) - 1]
                fits = (labels == query[1][:, None]) == same_label
                if same_label:
                    fits &= ids != query[0][:, None]
                else:
                    fits &= (scores <= query[3][:, None]) & (100 * scores >= MIN_PERCENT * query[3][:, None])
                # Score and place in one number: of equal scores the smallest id is the largest number.
                ranked = np.where(fits, (scores << BLOCK_BITS) + np.arange(BLOCK - 1, BLOCK - 1 - len(ids), -1), nothing)
                top = np.partition(ranked, -keep, axis=1)[:, -keep:] if len(ids) > keep else ranked
                found = np.where(top == nothing, nothing, top >> BLOCK_BITS)
                found_ids = ids[np.where(top == nothing, 0, BLOCK - 1 - (top & (BLOCK - 1)))]
                key = block["anchor_id"] + block["positive_id"]
                if key in best:
                    found = np.hstack([best[key][-2], found])
                    found_ids = np.hstack([best[key][-1], found_ids])
                    order = np.lexsort((found_ids, -found), axis=1)[:, :keep]
                    found, found_ids = (np.take_along_axis(x, order, 1) for x in (found, found_ids))
                best[key] = (query[0], query[2], query[3], found, found_ids)
        for *query, found, found_ids in best.values():
            query_no, place = np.nonzero(found != nothing)
            yield batch_of(
                **{name: column[query_no] for name, column in zip(("anchor_id", "positive_id", "positive_score"), query)},
                found_id=found_ids[query_no, place], score=found[query_no, place],
            )

    anchors = packed(queries, names).select(*names, F.col("vectors").alias("anchor_vectors"))
    path = work_path(blocks.sparkSession, "anchors")
    anchors.write.parquet(path)
    # Read back, the anchors have a known size, by which Spark decides on a broadcast.
    pairs = blocks.select("vec_id", "label", "vectors").crossJoin(blocks.sparkSession.read.parquet(path))
    found = map_batches(
        pairs, search, "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the rows that take part, one for each vec_id.

    Rows with a null id, label or vector, or a null or non-finite component, don't. Of rows
    that repeat an id the one of smallest label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    )


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    vectors has the columns vec_id, label and embedding (others are ignored), and is_anchor
    tells by vec_id or label which of its rows are anchors. An anchor's positives are the
    POSITIVES other rows of its label that score highest. For each of them, the NEGATIVES rows
    of other labels that score highest without beating the positive are returned, if they
    reach MIN_PERCENT of its score. Ties go to the smaller vec_id. Raises ValueError if scores
    could reach SCORE_LIMIT.
    """
    spark, path = vectors.sparkSession, work_path(vectors.sparkSession, "vectors")
    rows = usable(vectors)
    packed(rows, ["vec_id", "label"]).write.parquet(path)
    blocks = spark.read.parquet(path)
    anchors = rows.where(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), "embedding"
    )

    size = blocks.agg(
        F.coalesce(F.max("largest"), F.lit(0.0)).alias("largest"), F.coalesce(F.max("width"), F.lit(0)).alias("width"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), F.count("*").alias("n_blocks"),
    ).first()
    limit = size["largest"] ** 2 * size["width"] + 1
    if limit >= SCORE_LIMIT:
        raise ValueError(f"components of up to {size['largest'] / SCALE:g} give scores beyond {SCORE_LIMIT}")
    tasks = min(size["n_blocks"], size["n_rows"] * anchors.count() // PAIRS_PER_TASK + spark.sparkContext.defaultParallelism)
    blocks = blocks.repartition(max(1, tasks))

    positives = _best(
        blocks, anchors.withColumns({"positive_id": F.lit(0), "positive_score": F.lit(0)}), POSITIVES, int(limit), True
    ).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    negatives = _best(blocks, anchors.join(positives, "anchor_id"), NEGATIVES, int(limit), False)
    return negatives.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
