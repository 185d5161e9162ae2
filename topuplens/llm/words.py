"""Whole-batch word and shingle hashing over Arrow text columns.

A text column of a record batch is one UTF-8 buffer with offsets. Words (runs of
bytes other than space and U+0009..U+000D) are found and hashed for all documents
of a chunk at once with numpy, so tasks never loop over words in Python. Hashes
are 64-bit; sets of a few million shingles collide with negligible probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000  # documents hashed together; a longer document is a chunk of its own

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers never vanish modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hashing step modulo 2**64, starting with 1."""
    out = np.full(max(n, 1), _STEP)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive documents: ``first[i]:first[i + 1]`` are those of document ``i``."""

    rows: slice          # the documents' rows in the batch
    data: np.ndarray     # bytes as they stand in the text
    starts: np.ndarray   # byte positions in ``data``
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray   # byte positions of the documents


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and document offsets of a string column; nulls count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), at


def chunks(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Hash the words of all documents in a column, a bounded number of bytes at a time."""
    if len(column) == 0:
        return
    data, at = text_buffers(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(at, at[low] + CHUNK_BYTES, side="right")) - 1)
        yield _hashed(slice(low, high), data[at[low]:at[high]], at[low:high + 1] - at[low], lower)
        low = high


def _hashed(rows: slice, data: np.ndarray, bounds: np.ndarray, lower: bool) -> Words:
    inside = np.append(~_SPACE[data], False)
    edge = np.zeros(len(inside), dtype=bool)  # a document starts here, so a word does not continue
    edge[bounds] = True
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    hashes = np.empty(0, dtype=np.uint64)
    if len(starts):
        used = data[inside[:-1]]
        lengths = ends - starts
        at = np.cumsum(lengths) - lengths
        place = np.arange(len(used)) - np.repeat(at, lengths)
        codes = _BYTE_CODES[_LOWER[used] if lower else used] * powers(int(lengths.max()))[place]
        hashes = mix(np.add.reduceat(codes, at) + lengths.astype(np.uint64))
    return Words(rows, data, starts, ends, np.searchsorted(starts, bounds), hashes, bounds)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each word on; the last ``size - 1`` have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(powers(size)):
        total += hashes[k:k + n] * factor
    return mix(total + np.uint64(size))


def whole_windows(words: Words, size: int) -> np.ndarray:
    """For each window of the chunk, whether all its words belong to one document."""
    n = max(0, len(words.hashes) - size + 1)
    ok = np.ones(n + size, dtype=bool)
    for back in range(1, size):  # windows that start fewer than ``size`` words before a document's end
        cut = words.first[1:] - back
        ok[cut[cut >= 0]] = False
    return ok[:n]


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, ascending, and where each document's begin.

    A document of fewer than ``size`` words has its whole sequence as its only
    shingle; one without words has none.
    """
    counts = np.diff(words.first)
    hashed = window_hashes(words.hashes, size)
    parts: list[np.ndarray] = []
    for low, n in zip(words.first[:-1].tolist(), counts.tolist()):
        if n >= size:
            found = np.sort(hashed[low:low + n - size + 1])
            parts.append(found[np.append(True, found[1:] != found[:-1])])
        elif n:
            parts.append(window_hashes(words.hashes[low:low + n], n))
        else:
            parts.append(hashed[:0])
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return (np.concatenate(parts) if parts else hashed[:0]), bounds
