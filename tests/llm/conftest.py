"""Made-up documents that hold the cases every corpus operator has to stand."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, low string, key string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Null, empty and one-word texts, a long one, copies, near copies and shared passages; all invented."""
    rng = random.Random(3)
    base, passage = sentence(rng, 120), sentence(rng, 50)
    texts = [None, "", " \n\t ", "word", "two words", base, base, base.upper(), f"{base} one more", sentence(rng, 5000)]
    texts += [f"{sentence(rng, 60)}\n{passage}\n{sentence(rng, 40)}" for _ in range(6)]
    texts += [" ".join(w if rng.random() > rate else "x" + w for w in base.split()) for rate in (0.005, 0.01, 0.02, 0.1, 0.3)]
    texts += ["same " * 90, "Ünïcode tëxt\x0bwith odd spaces   and  gaps", *[sentence(rng, n) for n in (3, 4, 5, 34, 35, 36)]]
    return [(i * 3, t, "en", None, 7, "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def unnamed_docs(spark):
    """Rows without an id, and a repeated row."""
    return spark.createDataFrame([(None, "some text here"), (None, None), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
