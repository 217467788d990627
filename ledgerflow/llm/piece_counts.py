"""Token counts under a unigram piece vocabulary, by dynamic programming over a trie.

A text is cut at white space, and each word, marked with a leading ``▁``, is segmented into
the pieces of highest total score. The best segmentation of a word's beginning depends on
that beginning alone. The distinct words of a batch are therefore visited in sorted order,
which walks their trie depth first: forward scores are computed once for each shared prefix,
and each word's end stores its count.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, batch_of, map_batches, text_bytes

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁".encode()
# Score of a byte that no piece covers; low enough to be used only where nothing else fits.
BYTE_SCORE = -30.0


def read_pieces(path: str) -> dict[bytes, float]:
    """Piece scores from a sentencepiece model file.

    A merge-ranked vocabulary has ranks instead of probabilities; its pieces get the log
    probabilities of Zipf's law for their rank. Control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    scores = [model.get_score(i) for i in ids]
    ranked = min(scores) < -1000
    norm = math.log(sum(1 / (r + 1) for r in range(len(ids))))
    return {
        model.id_to_piece(i).encode(): -math.log(1 - score) - norm if ranked else score
        for i, score in zip(ids, scores)
    }


def count_pieces(words: Iterable[bytes], pieces: Mapping[bytes, float]) -> dict[bytes, int]:
    """Tokens in the best segmentation of each distinct word (ties: the fewest tokens)."""
    longest = max(map(len, pieces), default=1)
    counts: dict[bytes, int] = {}
    # Forward state at each depth of the path from the root to the last word's end.
    scores, tokens, last = [0.0], [0], b""
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, last):
            if a != b:
                break
            shared += 1
        del scores[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best, fewest = scores[end - 1] + BYTE_SCORE, tokens[end - 1] + 1
            for start in range(max(0, end - longest), end):
                score = pieces.get(word[start:end])
                if score is not None:
                    score += scores[start]
                    if score > best or (score == best and tokens[start] + 1 < fewest):
                        best, fewest = score, tokens[start] + 1
            scores.append(best)
            tokens.append(fewest)
        counts[word] = tokens[-1]
        last = word
    return counts


def token_counts(docs: DataFrame, pieces: Mapping[bytes, float]) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of docs; a null text has neither."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(pieces))

    def count(batches: Batches) -> Batches:
        for batch in batches:
            # Some thousand texts at a time bound the number of distinct words held.
            for i in range(0, batch.num_rows, 4096):
                part = batch.slice(i, 4096)
                texts = [text.as_py().split() for text in part.column(1)]
                distinct = set().union(*texts)
                counts = count_pieces((WORD_START + word for word in distinct), shared.value)
                by_word = {word: counts[WORD_START + word] for word in distinct}
                yield batch_of(
                    doc_id=part.column(0),
                    n_words=np.array([len(words) for words in texts], np.int64),
                    n_tokens=np.array([sum(map(by_word.__getitem__, words)) for words in texts], np.int64),
                )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")),
        count, "doc_id bigint, n_words bigint, n_tokens bigint",
    )


def document_token_counts(spark: SparkSession, sf_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token counts of the documents table; the vocabulary's folder defaults to TOKENIZER_DIR."""
    pieces = read_pieces(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), pieces)
