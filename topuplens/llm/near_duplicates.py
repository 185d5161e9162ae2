"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.components import connected_components
from topuplens.llm.scratch import discard, stage
from topuplens.llm.words import chunks, mix, shingle_sets

SHINGLE_WORDS = 5
#: 20 bands of 4 coordinates miss a pair at similarity 0.85 with probability 4e-7, at 0.8 with 3e-5.
BANDS, BAND_ROWS = 20, 4
BLOCK_COST, ROW_COST = 200_000, 200  # shingles in a block on average; each text counts as some more
BITMAP_WORDS = 2**18  # of 64 bits each
COLUMNS = 1024  # shingles whose owners are compared at once


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every document to its class of near-duplicates.

    Documents are sets of distinct 5-word shingles (A-Z lower-cased; a shorter
    document is one shingle). Two are linked when intersection / union reaches
    ``threshold``; a class is everything reachable over links.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id of the class) and ``kept`` (whether the row's id is that one).
    Null, empty and blank texts have no shingles and are linked with nothing. Rows
    with a null id take part, but can't name a class: alone, they get a null class
    and are kept. Repeated rows are copies of each other. Other columns are ignored.

    Method: all signature coordinates come from two permutations of the 64-bit
    shingle hashes, the second shifted circularly by one more for each coordinate.
    Documents with equal sets collapse to one representative first, so copies are
    never paired. In each bucket of a band, the most central text is compared with
    the other members on their full sets. Where these are not in one class then, they
    are compared block by block, without a row per pair.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stage(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "minhash")
    sets = stage(signed.where("n_shingles > 0").groupBy("set_a", "set_b")
                 .agg(F.min("doc_id").alias("rep")).where("rep is not null"), "minhash-sets")
    members = _bucket_members(signed, sets)
    links = _verified_links(members, docs, threshold)
    classes = connected_components(links).withColumnRenamed("id", "rep")
    labelled = sets.join(classes, "rep", "left").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("class"))
    component = F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("doc_id"))
    return (signed.drop("bands").join(labelled, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit hash of the shingle set, and one key per band for each document."""
    for batch in batches:
        for words in chunks(batch.column("text"), lower=True):
            shingles, bounds = shingle_sets(words, SHINGLE_WORDS)
            sizes = np.diff(bounds)
            filled = sizes > 0
            ids = batch.column("doc_id").slice(words.rows.start, len(sizes))
            set_a, set_b = np.zeros((2, len(sizes)), dtype=np.uint64)
            keys = np.zeros((len(sizes), BANDS), dtype=np.uint64)
            if filled.any():
                at = bounds[:-1][filled]
                moved = mix(shingles)  # the first permutation
                set_a[filled] = np.add.reduceat(moved, at)
                set_b[filled] = np.add.reduceat(mix(moved ^ np.uint64(0xABCDEF)), at)
                for band in range(BANDS):
                    key = np.full(int(filled.sum()), band, dtype=np.uint64)
                    for row in range(BAND_ROWS):
                        shift = np.uint64(band * BAND_ROWS + row)  # the second, shifted circularly
                        key = mix(key ^ np.minimum.reduceat(_second(moved + shift), at))
                    keys[filled, band] = key
            flat = pa.array(keys.reshape(-1).view(np.int64))
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes.astype(np.int64)), pa.array(set_a.view(np.int64)),
                 pa.array(set_b.view(np.int64)), pa.ListArray.from_arrays(ends, flat)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _second(x: np.ndarray) -> np.ndarray:
    """The permutation whose circular shifts give the coordinates."""
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xCA5A826395121157)
    x ^= x >> np.uint64(29)
    return x


def _bucket_members(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Representatives in band buckets of two or more, with how crowded their buckets are."""
    keys = (signed.join(sets.select(F.col("rep").alias("doc_id"), "set_a", "set_b"),
                        ["doc_id", "set_a", "set_b"], "left_semi")
            .select(F.col("doc_id").alias("rep"), "n_shingles", F.explode("bands").alias("key")).distinct())
    crowded = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stage(keys.join(crowded, "key"), "minhash-buckets")
    central = members.groupBy("rep").agg(F.sum("n").alias("weight"))
    weighted = stage(members.drop("n").join(central, "rep"), "minhash-buckets")
    discard(members)
    return weighted


def _verified_links(members: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Links between representatives, complete up to their classes."""
    wanted = members.select(F.col("rep").alias("doc_id")).distinct()
    texts = stage(_possibly(docs, wanted).join(wanted, "doc_id").dropDuplicates(["doc_id"]), "minhash-texts")
    pivots = members.groupBy("key").agg(F.min_by("rep", F.struct(-F.col("weight"), "rep")).alias("pivot"))
    others = stage(members.join(pivots, "key").where("rep <> pivot").drop("weight"), "minhash-others")
    discard(members)
    near = stage(_similar(others.select("pivot", "rep").distinct(), texts, threshold), "minhash-links")
    classes = connected_components(near).withColumnRenamed("id", "rep")
    others = others.join(classes, "rep", "left").select(
        "key", "rep", F.coalesce("component", "rep").alias("class"), (F.col("n_shingles") + ROW_COST).alias("cost"))
    others = stage(others, "minhash-others")
    rest = stage(_block_links(others, texts, threshold), "minhash-links")
    discard(texts)
    return near.unionByName(rest)


def _possibly(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Documents that may be among the ``wanted`` ids, so that few other texts are shuffled.

    The ids are marked in a bitmap of fixed size, which is broadcast. The fuller it is,
    the more other documents pass, but never does a wanted one fail.
    """
    def place(of: DataFrame) -> DataFrame:
        code = F.xxhash64("doc_id")
        return of.withColumns({"_word": F.pmod(code, F.lit(BITMAP_WORDS)), "_bit": F.shiftrightunsigned(code, 58).cast("int")})

    bitmap = place(wanted).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    return (place(docs).join(F.broadcast(bitmap), "_word").where(F.getbit("_bits", "_bit") == 1)
            .drop("_word", "_bit", "_bits"))


def _block_links(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between members of a bucket that are not yet in one class.

    Only members outside a bucket's largest class have to be compared with the others.
    Both sides are cut into blocks of bounded size, and a task compares two blocks.
    """
    sizes = members.groupBy("key", "class").agg(F.sum("cost").alias("cost"))
    blocks = sizes.groupBy("key").agg(F.sum("cost").alias("all"), F.max(F.struct("cost", "class")).alias("top"))
    blocks = blocks.where(F.col("all") > F.col("top.cost")).select(
        "key", F.col("top.class").alias("top"), F.ceil(F.col("all") / BLOCK_COST).alias("n_all"),
        F.ceil((F.col("all") - F.col("top.cost")) / BLOCK_COST).alias("n_few"))
    dealt = members.join(blocks, "key")

    def side(own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("rep"), F.col(f"n_{own}")).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"n_{other}") - 1)).alias(other)
        return dealt.select("key", "rep", F.lit(own == "few").alias("is_few"), "class", "top", place, every)

    rows = side("few", "all").where("class <> top").unionByName(side("all", "few"))
    rows = rows.join(texts.withColumnRenamed("doc_id", "rep"), "rep").select("key", "few", "all", "rep", "is_few", "text")
    return rows.groupBy("key", "few", "all").applyInArrow(
        lambda block: _classes_of_block(block, round(threshold * 1000)), "a long, b long")


def _classes_of_block(block: pa.Table, per_mille: int) -> pa.Table:
    """Compare the few with all members of a block; link each to the first of its class."""
    ids, first, row = np.unique(block.column("rep").to_numpy(), return_index=True, return_inverse=True)
    few = np.zeros(len(ids), dtype=bool)
    every = few.copy()
    is_few = block.column("is_few").to_numpy()
    few[row[is_few]], every[row[~is_few]] = True, True
    found = [shingle_sets(words, SHINGLE_WORDS) for words in
             chunks(block.column("text").take(pa.array(first)).combine_chunks(), lower=True)]
    size = np.concatenate([np.diff(bounds) for _, bounds in found])
    owner = np.repeat(np.arange(len(ids)), size)
    code = np.unique(np.concatenate([shingles for shingles, _ in found]), return_inverse=True)[1]
    while True:  # leave out shingles of one text alone, then texts with too few others for any link
        shared = np.bincount(code)[code] > 1
        able = np.bincount(owner[shared], minlength=len(ids)) * 1000 >= per_mille * size
        stay = shared & able[owner]
        if stay.all():
            break
        owner, code = owner[stay], code[stay]
    few, every = np.flatnonzero(few & able), np.flatnonzero(every & able)
    common = np.zeros((len(few), len(every)))
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], np.unique(code[order], return_inverse=True)[1]
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
        part = slice(*np.searchsorted(code, [low, low + COLUMNS]))
        has = np.zeros((len(ids), COLUMNS), dtype=np.float32)
        has[owner[part], code[part] - low] = 1
        common += has[few] @ has[every].T
    linked = common * 1000 >= per_mille * (size[few][:, None] + size[every] - common)
    label, before = np.arange(len(ids)), None
    while len(few) and len(every) and not np.array_equal(label, before):
        before = label.copy()
        label[few] = np.minimum(label[few], np.where(linked, label[every], len(ids)).min(axis=1))
        label[every] = np.minimum(label[every], np.where(linked, label[few][:, None], len(ids)).min(axis=0))
    moved = label != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[label[moved]]})


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    one = texts.select(F.col("doc_id").alias("rep"), F.col("text").alias("text_b"))
    two = texts.select(F.col("doc_id").alias("pivot"), F.col("text").alias("text_a"))
    joined = pairs.join(one, "rep").join(two, "pivot").select("pivot", "rep", "text_a", "text_b")
    per_mille = round(threshold * 1000)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots = batch.column("pivot").to_numpy()
            first = np.flatnonzero(np.append(True, pivots[1:] != pivots[:-1]))
            own = {int(pivots[i]): k for k, i in enumerate(first)}
            runs = batch.column("text_a").take(pa.array(first))
            sets: list[np.ndarray] = []
            for words in chunks(runs, lower=True):
                found, bounds = shingle_sets(words, SHINGLE_WORDS)
                sets += [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            keep = np.zeros(len(pivots), dtype=bool)
            for words in chunks(batch.column("text_b"), lower=True):
                found, bounds = shingle_sets(words, SHINGLE_WORDS)
                for i, a, b in zip(range(words.rows.start, words.rows.stop), bounds[:-1], bounds[1:]):
                    left, right = sets[own[int(pivots[i])]], found[a:b]
                    if min(len(left), len(right)) * 1000 < per_mille * max(len(left), len(right)):
                        continue
                    at = np.minimum(np.searchsorted(left, right), len(left) - 1)
                    common = int((left[at] == right).sum())
                    keep[i] = common * 1000 >= per_mille * (len(left) + len(right) - common)
            yield pa.RecordBatch.from_arrays(
                [batch.column("pivot").filter(pa.array(keep)), batch.column("rep").filter(pa.array(keep))],
                names=["a", "b"])

    return joined.mapInArrow(check, "a long, b long")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Keep one row of each class of near-duplicates, that with the smallest id.

    Of rows that share this id, all stay; so do rows without words or with a null id.
    """
    classes = near_duplicates(docs, threshold, id_col, text_col)
    extra = classes.where("not kept and doc_id is not null").select(F.col("doc_id").alias("_extra")).distinct()
    return docs.join(extra, docs[id_col].cast("long") == extra["_extra"], "left_anti")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus at similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), threshold=0.85)
