"""Benchmark passages in a corpus, found by SimHash over item-sized windows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.scratch import discard, stage
from topuplens.llm.words import chunks, mix, shingle_sets, window_hashes

SHINGLE_WORDS = 5
RADIUS = 20               # differing bits of 64 up to which a window is compared exactly
PASS_BYTES = 8_000_000    # benchmark text that one pass over the documents holds in memory
WINDOW_STEP = 2048        # windows fingerprinted at a time
COMMON_BITS = 20          # of a shingle's hash, by which the table of common shingles is addressed


class BenchmarkIndex:
    """Shingles, fingerprints and Hamming blocks of the items of one pass.

    ``spread`` says how many items of the whole benchmark hold a shingle, for those of
    these items that several hold. ``common`` says so for all shingles of the benchmark,
    by the first bits of their hash.
    """

    def __init__(self, items: list[tuple[int, str]], spread: dict[int, int], common: np.ndarray):
        self.ids, self.sizes, self.bags, grams = [], [], [], []
        for words in chunks(pa.array([text for _, text in items], pa.string()), lower=True):
            for k in range(len(words.first) - 1):
                hashes = words.hashes[words.first[k]:words.first[k + 1]]
                if len(hashes):
                    self.ids.append(items[words.rows.start + k][0])
                    self.sizes.append(len(hashes))
                    grams.append(window_hashes(hashes, min(SHINGLE_WORDS, len(hashes))))
        # A shingle that many items share, such as a common instruction, tells little about any.
        self.shingles = np.unique(np.concatenate([*grams, np.empty(0, dtype=np.uint64)]))
        self.weights = np.array([1 / spread.get(g, 1) for g in self.shingles.tolist()])
        self.common = common
        self.bags = [Counter(own.tolist()) for own in grams]
        self.sizes = np.array(self.sizes, dtype=np.int64)
        self.sizes_with: dict[int, set[int]] = {}  # of items that contain a shingle
        for size, own in zip(self.sizes.tolist(), self.bags):
            for shingle in own:
                self.sizes_with.setdefault(shingle, set()).add(size)
        # Weighted fingerprints find items by their own wording though a common part differs. Where items share
        # their whole wording, a changed word would outweigh it; fingerprints of equal weights find these.
        marks = [[fingerprints(own, weights, len(own))[0] for weights in self.weighings(own)] for own in grams]
        self.marks = np.array(marks, dtype=np.uint64).reshape(-1, 2).T
        # With more blocks than bits may differ, two fingerprints in the radius agree on a whole block.
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(low), np.uint64((1 << int(high - low)) - 1)) for low, high in zip(edges, edges[1:])]
        self.tables: list[list[dict[tuple[int, int], list[int]]]] = []
        for marks in self.marks:
            self.tables.append([])
            for shift, mask in self.blocks:
                table: dict[tuple[int, int], list[int]] = {}
                for item, mark in enumerate(marks):
                    table.setdefault((int(self.sizes[item]), int((mark >> shift) & mask)), []).append(item)
                self.tables[-1].append(table)

    def weighings(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights under which windows and items are fingerprinted, the same in every pass."""
        held = self.common[(shingles >> np.uint64(64 - COMMON_BITS)).astype(np.int64)]
        return 1 / np.maximum(held, 1), np.ones(len(shingles))

    def known(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shingles):
            return np.zeros(len(shingles), dtype=bool)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return self.shingles[at] == shingles

    def near(self, size: int, shingles: np.ndarray, run: int, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Items of this size and those ``starts`` of windows whose fingerprint is within the radius of theirs."""
        near: dict[int, list[np.ndarray]] = {}
        for weights, own, tables in zip(self.weighings(shingles), self.marks, self.tables):
            marks = fingerprints(shingles, weights, run)[starts]
            hits: dict[int, list[np.ndarray]] = {}
            for (shift, mask), table in zip(self.blocks, tables):
                values = (marks >> shift) & mask
                for value in np.unique(values).tolist():
                    for item in table.get((size, value), ()):
                        hits.setdefault(item, []).append(np.flatnonzero(values == value))
            for item, parts in hits.items():
                found = np.unique(np.concatenate(parts))
                near.setdefault(item, []).append(starts[found[np.bitwise_count(marks[found] ^ own[item]) <= RADIUS]])
        for item, parts in near.items():
            yield item, np.unique(np.concatenate(parts))

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Weighted Jaccard similarity of two bags; a shingle that the item lacks weighs as its own do on average."""
        other, own = Counter(shingles.tolist()), self.bags[item]
        keys = np.array([*own, *(other.keys() - own.keys())], dtype=np.uint64)
        a, b = (np.array([bag[k] for k in keys.tolist()], dtype=float) for bag in (own, other))
        weights = self.weights[np.searchsorted(self.shingles, keys[:len(own)])]
        weights = np.append(weights, np.full(len(keys) - len(own), weights.mean()))
        return float((weights * np.minimum(a, b)).sum() / (weights * np.maximum(a, b)).sum())


def fingerprints(shingles: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each run of ``size`` shingles: bit by bit, the sign of the weighted votes."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.where(bits == 1, weights[:, None], -weights[:, None])
    sums = np.vstack([np.zeros((1, 64)), np.cumsum(votes, axis=0)])
    signs = (sums[size:] - sums[:-size]) > 1e-9
    return np.packbits(signs, axis=1, bitorder="little").view(np.uint64).reshape(-1)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """List where documents repeat benchmark items, word for word or nearly.

    A document's windows of an item's size in words, or its whole text if that is
    shorter, are fingerprinted; fingerprints within the radius are found through shared
    Hamming blocks, then compared exactly by the weighted Jaccard similarity of their
    5-word shingles (A-Z lower-cased; an item of fewer words is one shingle). Only
    windows that hold a shingle of some item are fingerprinted, since any other has
    similarity 0.

    Returns ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``,
    one row for each separate passage: of overlapping matches with one item, the best,
    then the first. Null or blank texts and items match nothing. A null document id is
    reported as null; repeated rows are reported each. A large benchmark is worked
    through in passes of about ``pass_bytes`` of text, so that no task holds more than
    that. Weights come from the whole benchmark, so the passes don't change the result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col("text").alias("item")).dropna()
    total = items.agg(F.sum(F.octet_length("item"))).first()[0] or 0
    passes = -(-total // pass_bytes) or 1
    shared = stage(_shingles(items).groupBy("shingle").agg(F.count("*").cast("int").alias("n")).where("n > 1"),
                   "benchmark-shingles")
    common = np.zeros(2**COMMON_BITS, dtype=np.int32)
    places = shared.groupBy(F.shiftrightunsigned("shingle", 64 - COMMON_BITS).alias("place")).agg(F.max("n").alias("n")).toArrow()
    common[places.column("place").to_numpy()] = places.column("n").to_numpy()
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(passes)) == k)
        own = _shingles(part).distinct().join(shared, "shingle").toArrow()
        spread = dict(zip(own.column("shingle").to_numpy().view(np.uint64).tolist(), own.column("n").to_pylist()))
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in part.collect()], spread, common))
        rows = docs.mapInArrow(
            lambda batches, index=index: _passages(batches, index.value, threshold),
            "doc_id long, item_id long, first_word long, n_words long, similarity double")
        found = rows if found is None else found.unionByName(rows)
    discard(shared)
    return found


def _shingles(items: DataFrame) -> DataFrame:
    """The distinct shingles of each item."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in chunks(batch.column("item"), lower=True):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(words, SHINGLE_WORDS)[0].view(np.int64))], names=["shingle"])

    return items.select("item").mapInArrow(read, "shingle long")


def _passages(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex, threshold: float) -> Iterator[pa.RecordBatch]:
    short = sorted({int(n) for n in index.sizes if n < SHINGLE_WORDS})
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        rows = []
        for words in chunks(batch.column("text"), lower=True):
            for width in [*short, SHINGLE_WORDS]:
                hashed = window_hashes(words.hashes, width)
                hits = np.flatnonzero(index.known(hashed))
                owner = np.searchsorted(words.first, hits, side="right") - 1
                inside = hits + width <= words.first[owner + 1]
                hits, owner = hits[inside], owner[inside]
                for doc in np.unique(owner).tolist():
                    low, high = words.first[doc], words.first[doc + 1]
                    own = hits[owner == doc] - low
                    rows += [(ids[words.rows.start + doc], *match) for match in
                             _matches(hashed[low:high - width + 1], own, width, index, threshold)]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("doc_id", "item_id", "first_word", "n_words", "similarity"), r)) for r in rows],
            schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                              ("n_words", pa.int64()), ("similarity", pa.float64())]))


def _matches(shingles: np.ndarray, hits: np.ndarray, width: int, index: BenchmarkIndex,
             threshold: float) -> list[tuple[int, int, int, float]]:
    """Passages of one document among the windows that contain one of its ``hits``."""
    found: list[tuple[float, int, int, int]] = []
    hits_by_size: dict[int, list[int]] = {}  # a window is only compared with items of which it holds a shingle
    for hit, shingle in zip(hits.tolist(), shingles[hits].tolist()):
        for size in index.sizes_with[shingle]:
            if min(size, SHINGLE_WORDS) == width:
                hits_by_size.setdefault(size, []).append(hit)
    for size, own in hits_by_size.items():
        hits = np.array(own)
        run = min(size - width + 1, len(shingles))  # shingles in a window; a shorter document is one window
        covered = np.zeros(len(shingles) + 1, dtype=np.int64)
        np.add.at(covered, np.maximum(hits - run + 1, 0), 1)
        np.add.at(covered, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(covered)[:max(len(shingles) - run + 1, 0)])
        while len(starts):
            low = int(starts[0])
            now, starts = starts[starts < low + WINDOW_STEP], starts[starts >= low + WINDOW_STEP]
            part = shingles[low:int(now[-1]) + run]
            for item, near in index.near(size, part, run, now - low):
                for at in (near + low).tolist():
                    similarity = index.similarity(item, shingles[at:at + run])
                    if similarity >= threshold:
                        found.append((-similarity, at, item, run + width - 1))
    taken: dict[int, list[int]] = {}
    best = []
    for negative, at, item, size in sorted(found):
        if all(abs(at - other) >= size for other in taken.get(item, ())):
            taken.setdefault(item, []).append(at)
            best.append((index.ids[item], at, size, -negative))
    return best


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose document repeats no benchmark item; rows with a null id stay."""
    found = find_benchmark_passages(docs, benchmark, id_col=id_col, text_col=text_col)
    leaked = found.select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs[id_col].cast("long") == leaked["_leaked"], "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of benchmark items in all documents of the corpus."""
    return find_benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"),
                                   spark.read.parquet(f"{root}/benchmark.parquet"))
