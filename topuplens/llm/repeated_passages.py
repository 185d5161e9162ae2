"""Removal of word-for-word repeated passages, found by doubling window lengths."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.scratch import discard, free_shuffles, stage
from topuplens.llm.words import chunks, whole_windows, window_hashes

WINDOW_WORDS = 20
FIRST_WORDS = 5
PASSES = 4  # shares of the parts, by hash, that are shuffled one after the other to save disk


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one. All
    windows are judged on the input, so the first occurrence of any passage stays whole.

    Returns ``doc_id``, ``text`` (words left, joined by one space), ``n_words`` and
    ``n_removed`` for every row. Null texts count as empty; documents shorter than a
    window lose nothing, nor do rows with a null id. Rows that share an id don't count
    as earlier than each other.

    Method: a window can only be repeated if its parts are. Starting from a few words,
    each level keeps the windows whose smallest part of that length (by hash) occurs
    elsewhere, and extends them to twice the length, until none survive or the full
    window is reached. Neighbouring windows mostly share their smallest part, so short
    levels take few rows, and full-length windows are only compared where needed.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.hash(text_col).alias("version"))
    length, spans = min(FIRST_WORDS, window), None
    while True:
        source = (docs.withColumn("spans", F.lit(None).cast("array<int>")) if spans is None
                  else docs.join(spans, ["doc_id", "version"]))
        parts = stage(source.where("doc_id is not null").mapInArrow(
            lambda batches, length=length: _smallest_parts(batches, length, window),
            "part long, doc_id long, version int, low int, high int, again boolean"), "passage-parts")
        source, known = None, spans
        repeated = [_repeated_parts(parts.where(F.pmod("part", F.lit(PASSES)) == k), length == window)
                    for k in range(PASSES)]
        discard(parts, *([known] if known else []))
        spans = stage(reduce(DataFrame.unionByName, repeated).groupBy("doc_id", "version").agg(
            F.flatten(F.collect_list(F.array("low", "high"))).alias("spans")), "passage-spans")
        discard(*repeated)
        if length == window or spans.isEmpty():
            break
        length = min(2 * length, window)
    return docs.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(
        lambda batches: _without(batches, window), "doc_id long, text string, n_words long, n_removed long")


def _repeated_parts(parts: DataFrame, full: bool) -> DataFrame:
    """Places of parts that occur elsewhere; of ``full`` windows, only those that also start earlier."""
    repeated = parts.groupBy("part").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    found = parts.join(repeated, "part")
    if full:
        found = found.where("again or doc_id > first")
    places = stage(found.select("doc_id", "version", "low", "high"), "passage-places")
    del repeated, found  # so that their shuffle files can go before the next pass
    free_shuffles(parts.sparkSession)
    return places


def _marked(spans: pa.Scalar, n: int) -> np.ndarray:
    """Flags of ``n`` windows from a flat list of starts and ends."""
    steps = np.zeros(n + 1, dtype=np.int64)
    pairs = spans.values.to_numpy().reshape(-1, 2)
    np.add.at(steps, pairs[:, 0], 1)
    np.add.at(steps, pairs[:, 1], -1)
    return np.cumsum(steps)[:n] > 0


def _smallest_parts(batches: Iterator[pa.RecordBatch], length: int, window: int) -> Iterator[pa.RecordBatch]:
    """For the windows still in question, runs that share their smallest part of ``length`` words."""
    for batch in batches:
        ids, versions, spans = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy(), batch.column("spans")
        for words in chunks(batch.column("text")):
            smallest = window_hashes(words.hashes, length)
            place = np.arange(len(smallest))
            width, wanted = 1, window - length + 1
            while width < wanted:  # first minimum of ``wanted`` neighbours by overlapping steps
                step = min(width, wanted - width)
                keep = max(0, len(smallest) - step)
                later = smallest[step:] < smallest[:keep]
                place = np.where(later, place[step:], place[:keep])
                smallest = np.where(later, smallest[step:], smallest[:keep])
                width += step
            open_ = whole_windows(words, window)[:len(smallest)]
            first = words.first
            if spans.null_count < len(spans):
                for k in range(len(first) - 1):
                    n = first[k + 1] - first[k] - window + 1
                    if n > 0:
                        open_[first[k]:first[k] + n] &= _marked(spans[words.rows.start + k], n)
            at = np.flatnonzero(open_)
            owner = np.searchsorted(first, at, side="right") - 1
            keys = smallest[at]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (place[at[1:]] != place[at[:-1]]) | (at[1:] != at[:-1] + 1)
            low = np.flatnonzero(new)
            high = np.append(low[1:], len(at)) - 1
            keys, begin, owner = keys[low], at[low], owner[low]
            again = np.zeros(len(low), dtype=bool)  # the part stands further up in the same document
            order = np.lexsort((keys, owner))
            again[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids[words.rows][owner]), pa.array(versions[words.rows][owner]),
                 pa.array((begin - first[owner]).astype(np.int32)),
                 pa.array((at[high[:len(low)]] + 1 - first[owner]).astype(np.int32)), pa.array(again)],
                names=["part", "doc_id", "version", "low", "high", "again"])


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for words in chunks(batch.column("text")):
            for k in range(len(words.first) - 1):
                low, high = words.first[k], words.first[k + 1]
                keep = np.ones(high - low, dtype=bool)
                spans = batch.column("spans")[words.rows.start + k]
                if spans.is_valid:
                    pairs = spans.values.to_numpy().reshape(-1, 2)
                    covered = pa.scalar(np.column_stack([pairs[:, 0], pairs[:, 1] + window - 1]).reshape(-1).tolist())
                    keep = ~_marked(covered, high - low)
                left = [words.data[a:b].tobytes() for a, b in zip(words.starts[low:high][keep], words.ends[low:high][keep])]
                texts.append(b" ".join(left).decode())
                totals.append(high - low)
                removed.append(high - low - len(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and a digest of what is left without repeated passages."""
    left = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
