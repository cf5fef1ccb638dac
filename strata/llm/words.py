"""Vectorised word handling over Arrow text columns, for use inside Spark tasks.

A batch of texts is one byte buffer with row offsets.  Words are maximal runs
of bytes outside a set of ASCII separators, so UTF-8 text needs no decoding;
word and window hashes are computed for the whole buffer at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and lower-case letters (for lower-cased text).
NON_ALNUM = np.array([c < 0x80 and not (0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A) for c in range(256)])
_LOWER = np.array([c + 32 if 0x41 <= c <= 0x5A else c for c in range(256)], dtype=np.uint8)

#: Text bytes handled at once; bounds a task's memory however large a batch is.
SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """Words of several texts: byte ranges in ``data`` and the first word of each row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # row i holds words first[i] to first[i + 1]
    offsets: np.ndarray  # and bytes offsets[i] to offsets[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Cut batches into tables of at most ``limit`` text bytes, or one row."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table_slices(table, text, limit)


def table_slices(table: pa.Table, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Cut a table into tables of at most ``limit`` text bytes, or one row."""
    if not table.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(table[text]), 0).to_numpy()
    total, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield table.slice(start, end - start)
        start = end


def words_of(column: pa.Array | pa.ChunkedArray, separators: np.ndarray, lower: bool = False) -> Words:
    """Split every text of a column into words; NULL has none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    size = int(off[-1] - off[0])
    data = np.zeros(size + 8, np.uint8)  # the tail lets words be read eight bytes at a time
    if size:
        data[:size] = np.frombuffer(buffer, np.uint8)[off[0] : off[-1]]
    return split(_LOWER[data] if lower else data, off - off[0], separators)


def split(data: np.ndarray, off: np.ndarray, separators: np.ndarray) -> Words:
    """Split rows of bytes, which end eight bytes before ``data`` does, into words."""
    size = len(data) - 8
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~separators[data[:size]]
    edge = np.zeros(size + 1, bool)
    edge[off] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, starts, ends, np.searchsorted(starts, off), off)


#: Letters of either case, digits; all else as it is.
_SHAPE = np.array([97 if c >= 0x80 or 0x61 <= c <= 0x7A else 65 if 0x41 <= c <= 0x5A else 57 if 0x30 <= c <= 0x39 else c
                   for c in range(256)], dtype=np.uint8)


def shapes(words: Words, separators: np.ndarray) -> Words:
    """The words with each run of capitals, other letters or digits as one character."""
    data = _SHAPE[words.data]
    keep = np.ones(len(data), bool)
    keep[1:-8] = (data[1:-8] != data[:-9]) | ((data[1:-8] != 97) & (data[1:-8] != 65) & (data[1:-8] != 57))
    keep[words.starts] = True
    place = np.concatenate([[0], np.cumsum(keep[:-8], dtype=np.int64)])
    return split(data[keep], place[words.offsets], separators)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, read eight bytes at a time."""
    lengths = words.ends - words.starts
    eights = np.ndarray((max(len(words.data) - 7, 1),), "<u8", words.data, strides=(1,))
    out = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    todo, at = np.arange(len(lengths)), 0
    while len(todo):
        chunk = eights[words.starts[todo] + at]
        left = np.minimum(lengths[todo] - at, 8).astype(np.uint64)
        chunk &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8))
        out[todo] = mix(out[todo] * np.uint64(0x9FB21C651E98DF25) + chunk)
        at += 8
        todo = todo[lengths[todo] > at]
    return out


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """The hash of every run of ``size`` words; the last ``size - 1`` positions have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, seed, np.uint64)
    for k in range(size):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += hashes[k : k + n]
    return mix(out)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Positions (over all rows) at which ``size`` words of one row follow."""
    keep = np.arange(len(words.starts)) + size <= np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(keep)
