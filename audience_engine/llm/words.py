"""Words of whole batches of texts, hashed with array operations, and small helpers for tables.

A word is a run of bytes other than the six ASCII white-space characters.
Hashing works on the UTF-8 bytes of many texts at once, so no Python object
is made per word.  Equal words have equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
PIECE_BYTES = 4 << 20
MAX_BROADCAST_ROWS = 2_000_000


def bounded(table: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The table, marked for broadcast if it has few enough (short) rows."""
    return F.broadcast(table) if table.count() <= limit else table


def free_name(table: DataFrame, name: str) -> str:
    """The name, lengthened until the table has no column of that name in any case."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
                piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text volume; a longer text stands alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(size, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + piece_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes in one array, and where each text starts (one more entry: the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the index of each text's first word (one more entry: the count)."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    first = np.flatnonzero(inside & (~before | edge[:-1]))
    last = np.flatnonzero(inside & (~after | edge[1:]))
    place = np.repeat(first, last - first + 1)
    within = np.flatnonzero(inside) - place
    powers = np.cumprod(np.full(int(within.max(initial=0)) + 1, BASE, np.uint64))
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[within]
    heads = np.concatenate([[0], np.cumsum(last - first + 1)[:-1]]).astype(np.int64) if len(first) else first
    hashes = np.add.reduceat(terms, heads) if len(first) else np.zeros(0, np.uint64)
    return mix(hashes), np.searchsorted(first, starts)


def windows(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words within one text, and the index of its first word."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1:])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * BASE + words[at + k]
    return mix(out), at
