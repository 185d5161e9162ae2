"""Spelling variants: rare words one letter away from a more frequent word.

Two words that differ by one letter have letter multisets that, as binary vectors, differ in
two places at most. The letters are dealt into three parts, so one part of the multiset is
the same in both words, and so is half of the word. Words meet by an equi-join on these
signatures, which misses no near pair; their distance is then checked.

A word has a dozen signatures, which Spark's size estimates don't see: it would send them
all to the driver as a broadcast. So tables of words always meet by sort and merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.scratch import stage

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = 3  # of the letters; a changed letter touches two at most


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of all texts with their number ``n``, from ``min_length`` letters and ``min_count`` occurrences on.

    A word is a run of letters that is as long as possible; only A to Z change to lower
    case. Null and empty texts have no words; repeated rows count each time.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))).alias("run"))
    runs = runs.groupBy("run").count()
    return runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= min_count)


def _in_part(k: int) -> Callable[[Column], Column]:
    return lambda letter: letter["part"] == k


def _signatures(word: Column) -> Column:
    """Keys of which two words share at least one if a single letter tells them apart.

    A key holds the length of the longer word, the half before or after the letter, and one
    part of the letters.
    """
    letters = F.array_sort(F.split(word, ""))
    dealt = F.transform(letters, lambda c: F.struct(F.pmod(F.ascii(c), F.lit(PARTS)).alias("part"), c.alias("letter")))
    parts = [F.array_join(F.filter(dealt, _in_part(k))["letter"], "") for k in range(PARTS)]
    keys = []
    for longer in (F.length(word), F.length(word) + 1):
        half = F.floor(longer / 2).cast("int")
        for side, same in ((0, F.substring(word, F.lit(1), half)), (1, F.substring(word, F.length(word) - half + 1, half))):
            keys += [F.xxhash64(longer, F.lit(side), same, F.lit(k), part) for k, part in enumerate(parts)]
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` that differ by one inserted, deleted or replaced letter, in both directions."""
    signed = words.select("word", "n", F.explode(F.array_distinct(_signatures(F.col("word")))).alias("key"))
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    pairs = signed.join(other.hint("merge"), "key").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word with the near word that it is a variant of, and the last word that these lead to.

    ``words`` has distinct words and their numbers ``n``; null words are left out. ``form``
    is the most frequent near word (of equals the first in code-point order) if it occurs
    at least ``ratio`` times as often, else null. ``root`` follows the forms to the end and
    is the word itself without one. ``n_near`` counts the near words, ``form_n`` is the
    number of the form.
    """
    words = stage(words.select("word", F.col("n").cast("long").alias("n")).where("word is not null"), "spellings-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    found = words.join(best.hint("merge"), "word", "left").withColumn("is_form", -F.col("best.less") >= ratio * F.col("n"))
    found = stage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(F.col("is_form"), F.col("best.form")).alias("form"),
                               F.when(F.col("is_form"), -F.col("best.less")).alias("form_n")), "spellings-forms")
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow the links to their ends; each pass doubles the steps, and numbers grow with each step."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stage(links.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "spellings-roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links
