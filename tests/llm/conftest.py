"""Small odd documents shared by the corpus tests (all texts are made up)."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int) -> str:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubcdfglmnprst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def words():
    return prose


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs; other columns may be NULL."""
    def make(rows, source="web"):
        return spark.createDataFrame(
            [(i, t, None, source, None if t is None else len(t)) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs, empty and blank texts, repeated rows, a NULL key, a very long text."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (None, "no key"),
            (6, prose(6, 30_000)), (7, "x" * 50_000), (8, "Is onhe. " * 400)]
