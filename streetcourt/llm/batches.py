"""Feeding Python workers a few documents at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DOCUMENTS_AT_A_TIME = 256
#: Bytes of text that are split into words at a time, about.
BYTES_AT_A_TIME = 16_000_000


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = DOCUMENTS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of at most ``rows`` rows, so that Python objects of few texts exist at once."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def sized_batches(batches: Iterable[pa.RecordBatch], size: int = BYTES_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts whose column ``text`` has about ``size`` bytes, and at least one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        for first, end in pairwise([*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(batch)]):
            yield batch.slice(first, end - first)
