"""Small document tables that the tests build, odd rows among them."""

from __future__ import annotations

import random

LETTERS = {"en": "etaoinshr", "xx": "zqwkvjbpm"}


def words(seed: int, count: int, lang: str = "en") -> str:
    """Made-up words in the letters of one of two invented languages."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(count))


def documents(spark, texts, **extra):
    """doc_id from 0, text, and columns whose names the operators also use inside."""
    rows = [(k, t, "mine", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, piece string, length int")


ODD_TEXTS = [None, "", " ", "one", "tie", "tie", words(1, 40), words(2, 6000), "ümläut <b>&amp; ‮", "\n\n\n", "a" * 5000]
