"""Small document tables with odd rows; all texts, credentials among them, are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, component string, found int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "s", len(t or ""), "c", 1) for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def sentence():
    """A repeatable text of n invented words."""
    def make(seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(3, 9))) for _ in range(n))

    return make
