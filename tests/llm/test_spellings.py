"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from topuplens.llm.spellings import count_words, near_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts):
    forms, out = {}, {}
    for word, n in counts.items():
        beside = sorted((-counts[w], w) for w in counts if near(word, w))
        best = beside[0] if beside and -beside[0][0] >= 2 * n else (None, None)
        forms[word], out[word] = best[1], (n, len(beside), best[0] and -best[0])
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, *out[word])
    return out


def made_up_words(n):
    """Words of few letters, many of them with a letter added, dropped or changed."""
    rng, words = random.Random(3), set()
    while len(words) < n:
        word = "".join(rng.choice("abceé𝒳ÀZ") for _ in range(rng.randint(1, 9)))
        words.add(word)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "é", "tt"]) + word[at + rng.randint(0, 1):]
            words |= {word} if word else set()
    return {word: int(1.7 ** rng.randint(0, 14)) for word in sorted(words)}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    counts = {w: n for w, n in made_up_words(900).items() if len(w) >= 5}
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n int")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected(counts)
    assert len(rows) == len(counts)


def test_short_words_meet_too(spark):
    counts = made_up_words(200)
    pairs = near_words(spark.createDataFrame(list(counts.items()), "word string, n int")).collect()
    found = Counter((p.word, p.near) for p in pairs)
    assert found == Counter((a, b) for a in counts for b in counts if near(a, b))


def test_words_are_never_broadcast(spark):
    words = spark.createDataFrame([("letter", 9), ("leter", 3)], "word string, n long")
    for found in (near_words(words), spelling_variants(words)):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_word_counts(make, odd_texts):
    texts = [*odd_texts, "Élan élan ÉLAN straße naïve-Naïve NAÏVE x9yello Yello yellow's yello", "ab cd"]
    counts = Counter()
    for text in texts:
        text = (text[1] if isinstance(text, tuple) else text) or ""
        counts.update(re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text))
    rows = count_words(make(texts, clash=True)).collect()
    assert {r.word: r.n for r in rows} == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark, make):
    assert spelling_variants(count_words(make([None, ""]))).count() == 0
    assert spelling_variants(spark.createDataFrame([(None, 3), ("alone", 1)], "word string, n long")).collect() == [("alone", None, "alone", 1, 0, None)]
