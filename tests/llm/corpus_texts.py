"""Invented texts for the corpus operators: made up for these tests, with odd rows among them."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, sha string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    base, passage = sentence(rng, 200), sentence(rng, 90)
    near = base.split()
    near[50] = "changed"
    rows = [(i, sentence(rng, rng.randint(1, 300))) for i in range(30)]
    rows += [(30, base), (31, base), (32, " ".join(near)), (33, sentence(rng, 20) + " " + passage + " " + sentence(rng, 30))]
    rows += [(34, passage + "\n" + sentence(rng, 100)), (35, None), (36, ""), (37, " \n\t"), (38, "Two words"), (39, "two WORDS")]
    rows += [(40, "ab " * 400), (41, "é" * 900), (42, sentence(rng, 20_000)), (None, base), (43, "!!! ??? 123")]
    return rows
