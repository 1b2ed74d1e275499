"""Small corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def corpus(spark):
    """A function that makes a table of documents from texts; ids count up from 0."""
    def make(texts, lang=None, source="a"):
        pick = lambda x, i: x[i] if isinstance(x, list) else x
        rows = [(i, t, pick(lang, i), pick(source, i), None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)
    return make


@pytest.fixture()
def prose():
    """A function that makes up a text of so many words."""
    rng = random.Random(4)
    known = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
    return lambda n: " ".join(rng.choices(known, k=n))
