"""Made-up documents with the odd cases every operator has to handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, score string, size string"


@pytest.fixture(scope="session")
def doc_rows() -> list[tuple]:
    """Null, empty and very long texts, exact and near copies, repeated rows, a shared passage and a missing id."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeioustrn") for _ in range(rng.randrange(1, 9)))
    texts = [" ".join(word() for _ in range(rng.choice([0, 1, 2, 7, 60, 200]))) for _ in range(60)]
    passage = " ".join(word() for _ in range(70))
    texts += [f"{word()} {word()}\n{passage}, {word()}." for _ in range(8)]
    texts += [t.replace(" ", "  ", 1) for t in texts[:6]] + texts[10:20]
    texts += [texts[k] + " " + word() for k in range(40, 60)]
    texts += [None, "", " \n\t ", "... !!! 123", " ".join(word() for _ in range(30_000)), "x<|endoftext|> y", "É ß 日本語 a b"]
    rows = [(k, t, "xx", rng.choice(["a", "a", "a", "b", None]), "s", None) for k, t in enumerate(texts)]
    return [*rows, rows[45], rows[45], (None, texts[46], None, None, None, None), (3, "same id, other text", None, "b", None, None)]


@pytest.fixture(scope="session")
def docs(spark, doc_rows):
    return spark.createDataFrame(doc_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
