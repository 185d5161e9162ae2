"""Record batches of bounded size, whatever the number and length of their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK = 2_000_000  # bytes of text, or ids, in hand at a time; a longer row is a batch of its own


def bounded(batches: Iterator[pa.RecordBatch], at: int, length: Callable[[pa.Array], pa.Array]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``at`` is of bounded size, or that have one row."""
    for batch in batches:
        filled = np.cumsum(length(batch.column(at)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < len(batch):
            limit = CHUNK + (filled[low - 1] if low else 0)
            high = max(low + 1, int(np.searchsorted(filled, limit, side="right")))
            yield batch.slice(low, high - low)
            low = high
