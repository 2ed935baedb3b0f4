import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a documents table from texts; ids count from 0 unless given."""
    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in zip(ids, texts)],
                                     DOCS)
    return build


@pytest.fixture
def prose():
    """Invented sentences; the same seed gives the same words."""
    rng = random.Random(11)
    syllables = ["ka", "lo", "mi", "ter", "san", "vo", "rel", "du", "fen", "qui"]

    def write(n):
        return [("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))) for _ in range(n)]
    return write
