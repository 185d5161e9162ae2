"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from topuplens.llm import near_duplicates as near_duplicates_module
from topuplens.llm.components import connected_components
from topuplens.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def brute(texts, threshold):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            union = len(sets[a] | sets[b])
            if union and sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * union:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return [(len(s), label[k]) for k, s in enumerate(sets)]


def edited(text, at):
    words = text.split()
    for k in at:
        words[k] = f"new{k}"
    return " ".join(words)


def test_classes_equal_all_pairs(make):
    base = prose(1, 120)
    # Copies, one edit each (alike only through the base), a chain of growing edits, and strangers.
    texts = [prose(2, 50), *(edited(base, [10 * k + 3]) for k in range(11)), base, base, base.upper(),
             *(edited(base, range(0, 15 * k, 15)) for k in range(6)), *(prose(s, 40) for s in range(10, 20)),
             "one two", "one two", "one two three", "", None]
    rows = near_duplicates(make(texts), threshold=0.85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == brute(texts, 0.85)
    assert [r.kept for r in rows] == [r.component_id == r.doc_id for r in rows]


def test_large_group_near_the_threshold(make, monkeypatch):
    """Most texts lie just below the threshold to each other, so buckets stay open and are cut into blocks."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK_COST", 3000)
    base, rng = prose(30, 150), random.Random(4)
    texts = [edited(base, rng.sample(range(150), rng.choice([1, 2, 2, 3]))) for _ in range(90)]
    texts = [" ".join(w if not w.startswith("new") else f"{w}x{k // 2}" for w in t.split()) for k, t in enumerate(texts)]
    rows = near_duplicates(make(texts), threshold=0.9).orderBy("doc_id").collect()
    expected = brute(texts, 0.9)
    assert 10 < len({label for _, label in expected}) < 90
    assert [(r.n_shingles, r.component_id) for r in rows] == expected


def test_odd_rows(make, odd_texts):
    docs = make(odd_texts, clash=True)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(odd_texts)
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert [by_id[k].component_id for k in (0, 1, 2, 3, 5, 6, 7)] == [0, 1, 2, 3, 5, 5, 7]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(odd_texts) - 1
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(8, 60)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, None), (60, 59)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect() if r.id != r.component}
    assert found == {**{k: 100 for k in range(101, 141)}, **{k: 7 for k in range(8, 61)}}
    assert connected_components(links.where(F.lit(False))).count() == 0
