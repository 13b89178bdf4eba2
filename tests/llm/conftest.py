"""Small made-up documents for the text operators: odd rows, copies and long texts among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_words long, spans string"


def invented_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("ka lo mi re su ta vo ne pi do".split()) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(5)
    lines = lambda k: "\n".join(" ".join(invented_words(rng, rng.randint(3, 30))).capitalize() + "." for _ in range(k))
    texts = [lines(rng.randint(1, 6)) for _ in range(40)]
    long = texts[3].split()
    near = long.copy()
    near[len(near) // 2] = "zzz"
    texts += [texts[0], texts[0], texts[1] + "\n" + texts[2], " ".join(near), " ".join(long), None, "", " \n\t ", "one", "One", "ka " * 3000,
              lines(300), "12345 67", "x\0y z", "über Öl\n\nüber öl"]
    out = [(i, t, "aa", 1, "taken") for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[7], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Columns beside id and text have names that the operators use as well."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
