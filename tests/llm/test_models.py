"""Quality, languages, tokens and fingerprints."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from topuplens.llm import byte_pairs, languages, phrase_fingerprints, quality

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_quality_on_held_out_rows(spark, make, odd_texts):
    good = [prose(k, 80) + "." for k in range(300)]
    bad = [" | ".join(prose(k, 80).split()) for k in range(300, 400)]
    docs = make([*good, *bad])
    labels = docs.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"), F.lit(None).alias("text"))
    model = quality.fit_quality(docs.where("doc_id % 3 > 0"), labels)
    scored = quality.score_quality(docs, model).where("doc_id % 3 = 0")
    right = scored.where((F.col("quality_score") >= 0.5) == (F.col("doc_id") < 300)).count()
    assert right >= 0.97 * scored.count()
    odd = quality.score_quality(make(odd_texts, clash=True), model).collect()
    assert len(odd) == len(odd_texts) and all(0 <= r.quality_score <= 1 for r in odd)
    blank = quality.fit_quality(docs, labels.limit(0))
    assert {r.quality_score for r in quality.score_quality(docs, blank).collect()} == {0.5}


def test_isotonic_pools_neighbours_out_of_order():
    assert quality.isotonic(np.array([0, 2, 1, 4.0]), np.array([2, 2, 2, 4.0])).tolist() == [0, 0.75, 0.75, 1]


def test_languages(make, odd_texts):
    # Two made-up languages with their own syllables.
    other = str.maketrans("tarimokelusan", "bevodgupizfyn")
    texts = [prose(k, 40) if k % 2 else prose(k, 40).translate(other) for k in range(80)]
    docs = make(texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    model = languages.fit_languages(docs.where("doc_id < 60"))
    out = languages.detect_languages(docs.drop("lang"), model).collect()
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") for r in out)
    mixed = languages.detect_languages(make([texts[61] * 2 + " " + texts[62], None, "12 34 !", ""]), model).orderBy("doc_id").collect()
    assert mixed[0].lang_pred == "aa" and 0.5 < mixed[0].lang_shares["aa"] < 0.85
    assert [(r.lang_pred, r.lang_score) for r in mixed[1:]] == [("und", 0.0)] * 3
    assert languages.detect_languages(make(odd_texts, clash=True), model).count() == len(odd_texts)
    nothing = languages.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.detect_languages(docs, nothing).collect()} == {"und"}


def test_tokens_equal_the_public_encoder_and_decode(make, odd_texts):
    ranks = byte_pairs.read_ranks()
    encoder = tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    signs = " \t\n\r\x1c\x85  　​aeéß中文ก\U0001f600١½'stdlm.-=<|>\x00"
    texts = [t[1] if isinstance(t, tuple) else t for t in odd_texts]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += ["=" * 3000, "ab" * 2000, " " * 1000 + "x", "<|endoftext|>"]
    coded = byte_pairs.encode(make(texts, clash=True), ranks)
    for r in byte_pairs.decode(coded, ranks).collect():
        assert r.tokens == encoder.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()
    assert byte_pairs.encode(make([]), ranks).count() == 0


def test_neighbours_and_edits(spark, make):
    texts = [None, "", "x", *(prose(k, 20 + k) for k in range(40)), prose(5, 25), prose(5, 25)]
    docs = make(texts).repartition(7)
    rows = {r.doc_id: r for r in phrase_fingerprints.with_next(docs).mapInArrow(
        phrase_fingerprints._compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double").collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        own, following = text or "", texts[k - 1] or ""
        edited = own[:len(own) - len(own) // 2] + following[:len(own) // 2]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].n_chars == len(own)
    assert rows[len(texts) - 1].near_next == 1
    assert phrase_fingerprints.with_next(make([])).count() == 0
    alone = phrase_fingerprints.with_next(make(["only"])).collect()
    assert [(r.doc_id, r.guest) for r in alone] == [(0, False), (0, True)]


def test_fingerprints_follow_shared_phrases(make, odd_texts):
    assert phrase_fingerprints.phrases("aababc") == {"a", "ab", "abc"}
    text = prose(1, 400)
    marks = [phrase_fingerprints.signature(t) for t in (text, text, text[:-40] + prose(2, 6), prose(3, 400).upper())]
    near = [phrase_fingerprints.likeness(marks[0], m) for m in marks]
    assert near[1] == 1 and near[2] > 0.8 and near[3] < 0.1
    rows = phrase_fingerprints.fingerprints(make(odd_texts, clash=True)).collect()
    assert len(rows) == len(odd_texts) and len({r.fingerprint for r in rows if r.doc_id in (5, 6)}) == 1
