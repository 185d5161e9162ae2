"""Byte-level BPE: documents to token ids by a published rank file, and back."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.batches import bounded

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, then letters, digits and other signs with an optional leading blank, then white space.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
         r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
LONG_WORD = 200          # bytes above which a heap finds the next pair faster than a scan
NEVER = 1 << 60          # rank of pairs that don't merge
CACHED_WORDS = 600_000  # distinct words whose ids a task remembers; it starts afresh beyond that


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file; by default the multilingual one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class WordIds(dict):
    """Ids of each distinct word as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(merge_ranked(word.encode(), self.ranks), dtype="<u4").tobytes()
        return ids


def merge_ranked(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join neighbours of the lowest rank, leftmost first, until no pair has a rank."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _merge_long(word, ranks)
    pieces = [word[i:i + 1] for i in range(len(word))]
    order = [ranks.get(word[i:i + 2], NEVER) for i in range(len(word) - 1)]
    while order and (lowest := min(order)) != NEVER:
        i = order.index(lowest)
        pieces[i] += pieces.pop(i + 1)
        order.pop(i)
        if i:
            order[i - 1] = ranks.get(pieces[i - 1] + pieces[i], NEVER)
        if i < len(order):
            order[i] = ranks.get(pieces[i] + pieces[i + 1], NEVER)
    return [ranks[piece] for piece in pieces]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges by a heap of pairs, near linear for a run of a million equal signs."""
    end = list(range(1, len(word) + 1))   # where the piece that starts here ends; 0: merged into another
    before = list(range(-1, len(word)))   # where the piece to the left starts
    heap = [(rank, i, i + 2) for i in range(len(word) - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, low, high = heapq.heappop(heap)
        middle = end[low]
        if not middle or middle >= high or end[middle] != high:
            continue  # one of the pieces has changed since
        end[low], end[middle], before[high] = high, 0, low
        if high < len(word) and (rank := ranks.get(word[low:end[high]])) is not None:
            heapq.heappush(heap, (rank, low, end[high]))
        if low and (rank := ranks.get(word[before[low]:high])) is not None:
            heapq.heappush(heap, (rank, before[low], high))
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "tokens",
           digest_col: str | None = None) -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    Each match of the split pattern is encoded by itself, without special tokens. Null
    and empty texts have no tokens. All rows and other columns stay as they are; a
    column named like ``ids_col`` is replaced. With ``digest_col``, the SHA-256 of the ids
    as little-endian unsigned 32-bit integers is added too.
    """
    docs = docs.drop(*{ids_col, digest_col} - {text_col, None})
    schema = docs.withColumn(ids_col, F.array().cast("array<int>"))
    schema = (schema.withColumn(digest_col, F.lit("")) if digest_col else schema).schema
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, find = WordIds(shared.value), regex.compile(SPLIT).findall
        for batch in bounded(batches, at, pc.binary_length):
            coded = [b"".join([ids_of[w] for w in find(text.as_py() or "")]) for text in batch.column(at)]
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(coded), dtype="<i4"))
            digests = [pa.array([hashlib.sha256(own).hexdigest() for own in coded])] if digest_col else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), ids), *digests],
                                             names=schema.names)

    return docs.mapInArrow(add, schema)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "tokens", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes of each row's tokens, joined; null token lists give no bytes.

    An id that the rank file lacks is an error, as the text could not be whole.
    """
    tokens = tokens.drop(bytes_col)
    schema = tokens.withColumn(bytes_col, F.lit(b"")).schema
    at = tokens.columns.index(ids_col)
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = {rank: token for token, rank in shared.value.items()}
        pieces = pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary())
        for batch in bounded(batches, at, pc.list_value_length):
            yield pa.RecordBatch.from_arrays([*batch.columns, _joined(batch.column(at), pieces)], names=schema.names)

    return tokens.mapInArrow(add, schema)


def _joined(lists: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The pieces of all lists laid end to end, cut where a list ends."""
    spelled = pieces.take(lists.flatten())
    if spelled.null_count:
        raise ValueError("an id is not in the rank file")
    _, offsets, data = spelled.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[:len(spelled) + 1]
    ends = np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()])
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(edges[ends].astype(np.int32)), data])


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ranks = read_ranks()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, ranks, digest_col="ids_sha256").drop("text"), ranks)
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
