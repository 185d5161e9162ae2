"""Small corpora with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that operators also use for themselves; they must pass through or be ignored.
EXTRA = ", n long, low int, key long, rep long, spans string, bucket string, stats string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "ke", "lu", "san"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def make(spark):
    def build(texts, clash=False):
        """Rows with ids from 0, or ``(id, text)`` pairs as given."""
        rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
        if clash:
            return spark.createDataFrame([(i, t, None, None, None, 1, 2, 3, 4, "a", "b", "c") for i, t in rows], SCHEMA + EXTRA)
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one word, odd spaces, and one very long text."""
    return [None, "", " \n\t ", "word", "a b 　 c\x0b\x0cd", prose(7, 30_000), prose(7, 30_000), "\n\n", (None, "no id at all here now"), (None, None)]
