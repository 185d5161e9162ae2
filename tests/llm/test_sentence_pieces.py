"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from topuplens.llm.sentence_pieces import BLANK, MODEL_FILE, Pieces, decode, encode


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


@pytest.fixture(scope="module")
def pieces():
    return Pieces()


def mixed_texts(pieces, n):
    """Made-up texts of random pieces, runs of blanks, and characters without a piece."""
    rng, known = random.Random(4), list(pieces.ids)
    parts = [lambda: rng.choice(known), lambda: " " * rng.randint(1, 40), lambda: rng.choice(f"{BLANK}\n\t　é😀🏽\x00ab0"),
             lambda: "".join(rng.choice("etaoin") for _ in range(rng.randint(1, 9)))]
    return ["".join(rng.choice(parts)() for _ in range(rng.randint(0, 15))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(make, odd_texts, pieces, library):
    texts = [t[1] if isinstance(t, tuple) else t for t in odd_texts] + ["=" * 50_000, "明日" * 9_000] + mixed_texts(pieces, 3000)
    docs = make([*odd_texts, *texts[len(odd_texts):]], clash=True)
    rows = decode(encode(docs, pieces), pieces).collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = library.encode(text or "")
        assert (row.text, row.tokens, row.decoded) == (text, ids, library.decode(ids))
        assert row.low == 2 and row.spans == "a"


def test_any_ids_decode_like_the_library(spark, pieces, library):
    rng = random.Random(8)
    lists = [None, []] + [[rng.choice([rng.randrange(1, 262), rng.randrange(1, 32_000)]) for _ in range(rng.randint(1, 9))]
                          for _ in range(2000)]
    rows = decode(spark.createDataFrame([(k, ids) for k, ids in enumerate(lists)], "k int, tokens array<int>"), pieces).collect()
    assert [r.decoded for r in rows] == [library.decode(ids or []) for ids in lists]


def test_no_rows(make, pieces):
    coded = decode(encode(make([]), pieces), pieces)
    assert coded.columns[-2:] == ["tokens", "decoded"] and coded.count() == 0


def test_columns_named_like_the_results_are_replaced(spark, pieces):
    docs = spark.createDataFrame([("one two", "old", "older")], "text string, tokens string, decoded string")
    row = decode(encode(docs, pieces), pieces).first()
    assert row.decoded == "one two" and isinstance(row.tokens, list)
