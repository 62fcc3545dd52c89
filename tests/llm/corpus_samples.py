"""Fixtures with made-up documents."""

import pytest

WORDS = "amber birch cedar delta ember flint grove heron inlet jasper kelp larch maple north ochre pearl quartz river slate tulip".split()


def prose(n, seed=0):
    """Made-up text of ``n`` words that repeats no short run."""
    return " ".join(f"{WORDS[(i * 7 + seed) % 20]}{(i * 13 + seed * 31) % 997}" for i in range(n))


@pytest.fixture
def text():
    return prose


@pytest.fixture
def odd_docs(spark):
    """Null, empty and blank texts, a tie, a repeated row, a very long text, and columns with clashing names."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, prose(60)), (5, prose(60)), (5, prose(60)), (6, prose(30_000, 3)), (7, "Été")]
    return spark.createDataFrame([(i, t, "en", "x", 0, 0.5) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score double")
