"""Document fingerprints from the phrases of a Lempel-Ziv parse."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.words import mix

COORDINATES = 128
PHRASES = 4096  # phrases permuted at once
_FACTORS = np.random.default_rng(3).integers(0, 2**62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BUCKETS = 2000  # ranges of ids, at most, in which neighbours are paired


def phrases(text: str) -> set[str]:
    """The dictionary a Lempel-Ziv parse builds: each phrase is a known one plus one character."""
    known: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


def signature(text: str) -> np.ndarray:
    """Smallest hashes of the phrase set under many permutations, 16 bits each; zeros without text."""
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(p) for p in phrases(text)), np.uint64)
    if not len(hashes):
        return np.zeros(COORDINATES, dtype=np.uint16)
    smallest = np.min([np.multiply.outer(_FACTORS, hashes[low:low + PHRASES]).min(axis=1)
                       for low in range(0, len(hashes), PHRASES)], axis=0)
    return (mix(smallest) & np.uint64(0xFFFF)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal coordinates, an estimate of how many phrases two texts have in common."""
    return float((a == b).mean())


def fingerprints(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """Add each whole text's fingerprint in hexadecimal; null counts as empty, equal texts agree."""
    docs = docs.drop(out_col)
    schema = docs.withColumn(out_col, F.lit("")).schema
    at = docs.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signature(text.as_py() or "").tobytes().hex() for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=schema.names)

    return docs.mapInArrow(add, schema)


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal rows so that each is directly followed by its next document, by descending id.

    Returns ``bucket``, ``doc_id``, ``text`` and ``guest``, ordered within partitions by
    bucket and descending id. A bucket is a range of ids; its last row is a guest, the
    first document of the next range (after the last range: of the first), so pairs can
    be read off each bucket alone and no task sees more than a range. Rows with a null
    id count as the last ones.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = min(BUCKETS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = F.lit(sorted({int(c) for c in cuts})).cast("array<bigint>")
    # Buckets count downwards from the largest ids; nulls come last.
    bucket = F.coalesce(F.size(F.filter(splits, lambda cut: cut >= F.col("doc_id"))), F.size(splits) + 1)
    dealt = docs.withColumn("bucket", bucket)
    heads = [tuple(r) for r in dealt.groupBy("bucket").agg(F.max("doc_id")).orderBy("bucket").collect()]
    if not heads:
        return dealt.select("bucket", "doc_id", "text", F.lit(False).alias("guest"))
    hosts = {head: host for (_, head), (host, _) in zip(heads, [heads[-1], *heads[:-1]])}
    table = docs.sparkSession.createDataFrame(list(hosts.items()), "head long, host int")
    guests = (docs.join(F.broadcast(table), F.col("doc_id").eqNullSafe(F.col("head")))
              .select(F.col("host").alias("bucket"), "doc_id", "text", F.lit(True).alias("guest")))
    return (dealt.select("bucket", "doc_id", "text", F.lit(False).alias("guest")).unionByName(guests)
            .repartition(len(heads), "bucket")
            .sortWithinPartitions("bucket", "guest", F.desc("doc_id")))


def _half_replaced(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    last = None
    for batch in batches:
        rows = []
        for bucket, doc_id, text, guest in zip(*(batch.column(k) for k in range(4))):
            text = text.as_py() or ""
            now = (bucket.as_py(), doc_id.as_py(), text, signature(text))
            if last is not None and last[0] == now[0]:
                _, key, own, mark = last
                edited = _half_replaced(own, text)
                changed = signature(edited)
                rows.append((key, len(own), hashlib.sha256(edited.encode()).hexdigest(), mark.tobytes().hex(),
                             changed.tobytes().hex(), likeness(mark, changed), likeness(mark, now[3])))
            last = None if guest.as_py() else now
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()])], names=names)


def fingerprint_stability(spark: SparkSession, root: str) -> DataFrame:
    """How alike each document's fingerprint is to that of its half-replaced text and of its neighbour."""
    return with_next(spark.read.parquet(f"{root}/documents.parquet")).mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                   "edited_fingerprint string, near_edited double, near_next double")
