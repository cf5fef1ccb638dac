"""Removal of byte strings that repeat across documents, by sorting suffixes.

Only suffixes that can repeat are sorted.  Every 50-byte window is filed under
its rarest-looking 20-byte gram (the one with the smallest hash), which is the
same wherever the window stands.  Neighbouring windows with the same gram make
up a *stretch*.  Three cases are left for a gram:

1. one stretch only, in one document: nothing repeats;
2. a stretch that an earlier document holds as a whole: all of it repeats;
3. different stretches around the same gram: their suffixes are sorted, and
   equal neighbours in that order are the repeats.

The sort is a merge sort.  Two suffixes are compared by the length of their
common beginning, which a binary search over hashes of prefixes finds.  Equal
neighbours are checked byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import mix, slices
from strata.session import materialize

WINDOW = 50
#: Longer grams are shared by chance less often, shorter ones make fewer stretches.
GRAM = 20
#: Windows of one stretch, so that they fit the bits of a positive long.
_MOST_WINDOWS = 63
#: Text bytes hashed at once; bounds a task's memory at about 80 bytes for each.
_SLICE_BYTES = 2 << 20

_BASES = (0x9FB21C651E98DF25, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class PrefixHashes:
    """Polynomial hashes of any part of a byte buffer, from sums over its prefixes."""

    def __init__(self, data: np.ndarray, base: int = _BASES[0]):
        self._powers, self._inverse = _powers(base, 1 << int(len(data)).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._inverse[starts]

    def everywhere(self, length: int) -> np.ndarray:
        """The hash of ``length`` bytes from each position on."""
        n = len(self._sums) - length
        return (self._sums[length:] - self._sums[:n]) * self._inverse[:n]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes from ``a`` and ``b`` on are equal, up to ``most``, by binary search."""
        shift = self._inverse[a] * self._powers[b]
        # Sums differ by the same amount from ``b`` on as from ``a`` on, once shifted, for as long as the bytes are equal.
        offset = self._sums[b] - self._sums[a] * shift
        equal = np.zeros(len(a), np.int64)
        for step in (1 << k for k in reversed(range(most.bit_length()))):
            ahead = np.minimum(equal + step, most)
            same = self._sums[b + ahead] - self._sums[a + ahead] * shift == offset
            equal = np.where(same, ahead, equal)
        return equal


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse modulo 2^64."""
    steps = np.ones((2, size), np.uint64)
    steps[:, 1:] = [[base], [pow(base, -1, 1 << 64)]]
    return tuple(np.cumprod(steps, axis=1))


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """Remove bytes covered by a 50-byte string that also starts in an earlier document.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Texts are
    compared as UTF-8 bytes and judged as given; "earlier" means a smaller
    ``doc_id``.  Returns ``doc_id``, ``kept`` (the bytes left, which may end
    within a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of
    removed bytes), one row for each row.  A NULL text is empty.  Rows without
    a ``doc_id``, and rows that share one but differ in text, are neither
    searched nor matched and keep their bytes; equal rows do not remove each
    other's.  A text of any length is hashed in parts of 2 MB.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    searched = docs.where("doc_id IS NOT NULL")
    digest = F.xxhash64("text")
    unclear = searched.groupBy("doc_id").agg(F.min(digest).alias("a"), F.max(digest).alias("b")).where("a <> b").select("doc_id")
    if not (unclear := materialize(unclear, "unclear")).isEmpty():
        searched = searched.join(unclear, "doc_id", "left_anti")

    stretches = searched.mapInArrow(_stretches, "key long, doc_id long, place long")
    judged = (stretches.repartition("key").sortWithinPartitions("key", F.shiftrightunsigned("place", _FORM), "doc_id")
              .mapInArrow(_judge, "key long, doc_id long, start int, windows int, settled boolean"))
    judged = materialize(judged, "stretches")

    # The text around grams that stand in different surroundings.
    asked = judged.where("NOT settled").groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "windows")).alias("asked"))
    part = lambda a: F.substring(F.col("text").cast("binary"), a.start + 1, a.windows + WINDOW - 1)
    around = searched.join(asked, "doc_id").select(
        "doc_id", F.inline(F.transform("asked", lambda a: F.struct(a.key.alias("key"), a.start.alias("start"), part(a).alias("part")))))
    around = materialize(around, "surroundings")
    # By range, so that a gram in very many surroundings is spread over tasks.
    found = materialize(around.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
                        .mapInArrow(_find_repeats, _FOUND), "suffixes")

    whole = judged.where("settled").selectExpr("doc_id", "start", "~shiftleft(-1L, windows) AS repeats")
    cuts = (whole.unionByName(found.where("a IS NULL").select("doc_id", "start", "repeats")).unionByName(_across_batches(found))
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "repeats")).alias("cuts")))
    return docs.join(cuts, "doc_id", "left").select("doc_id", "text", "cuts").mapInArrow(
        _cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


#: In ``place``, from the top: 26 bits of the stretch's hash, 31 of its start, 6 of its windows, and whether it is settled.
_FORM, _START, _COUNT = 38, 7, 1


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Texts as bytes with their ends and ids; a long text comes in overlapping parts with their offset."""
    for table in slices(batches, "text", _SLICE_BYTES):
        data, off = _bytes(table["text"])
        ids = table["doc_id"].to_numpy()
        if len(ids) > 1 or off[-1] <= 2 * _SLICE_BYTES:
            yield data, off, ids, 0
            continue
        for start in range(0, int(off[-1]), _SLICE_BYTES):
            part = data[start : min(start + _SLICE_BYTES + WINDOW - 1, off[-1])]
            yield np.append(part, np.zeros(WINDOW, np.uint8)), np.array([0, len(part)]), ids, start


def _bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's values end to end, with a tail of zeros, and the offset of each."""
    values = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks]) if column.num_chunks else pa.array([], pa.large_binary())
    _, offsets, buffer = values.buffers()
    off = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    data = np.zeros(int(off[-1] - off[0]) + WINDOW, np.uint8)
    if len(data) > WINDOW:
        data[:-WINDOW] = np.frombuffer(buffer, np.uint8)[off[0] : off[-1]]
    return data, off - off[0]


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of ``size`` values from each position on."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[: len(values) - step], values[step:])
        width += step
    return values


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """File every window of each text under its gram, neighbours with the same gram together.

    Where several documents of a slice hold the same stretch, only the earliest
    asks for others; the later ones are settled and go to keys of their own.  So
    a passage in very many documents does not fill one group.
    """
    for data, off, ids, offset in _pieces(batches):
        at = np.flatnonzero(np.arange(off[-1]) + WINDOW <= np.repeat(off[1:], np.diff(off)))
        if not len(at):
            continue
        hashes = PrefixHashes(data)
        keys = _least(mix(hashes.everywhere(GRAM)), WINDOW - GRAM + 1)[at]
        head = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1)]))
        nth = np.arange(len(at)) - np.repeat(head, np.diff(np.append(head, len(at))))
        head = np.flatnonzero(nth % _MOST_WINDOWS == 0)
        count = np.diff(np.append(head, len(at)))
        start, keys = at[head], keys[head]
        form = mix(hashes.of(start, count + WINDOW - 1) + count.astype(np.uint64)) >> np.uint64(_FORM)
        row = np.searchsorted(off, start, "right") - 1
        docs, start = ids[row], start - off[row] + offset
        order = np.lexsort((docs, form, keys))
        keys, form, docs, start, count = (x[order] for x in (keys, form, docs, start, count))
        head = np.flatnonzero(_changes(keys, form))
        settled = docs > np.repeat(docs[head], np.diff(np.append(head, len(docs))))
        keys[settled] = mix(keys[settled] ^ mix(docs[settled].view(np.uint64)))
        place = form << np.uint64(_FORM) | (start << _START | count << _COUNT | settled).astype(np.uint64)
        yield pa.record_batch({"key": keys.view(np.int64), "doc_id": docs, "place": place.view(np.int64)})


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle stretches that an earlier document holds as a whole; ask about first ones if their gram has others.

    Rows come sorted by key, stretch and document.  Between batches only the
    first row of the last stretch is kept.
    """
    last = np.zeros((3, 0), np.int64)
    crowded = told = False  # whether the last key has several stretches, and the kept row has been returned
    for batch in batches:
        rows = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("key", "doc_id", "place")])
        rows = np.concatenate([last, rows], axis=1)
        keys, docs, place = rows
        form = place.view(np.uint64) >> np.uint64(_FORM)
        if not len(keys):
            continue
        key_head, head = np.flatnonzero(_changes(keys)), np.flatnonzero(_changes(keys, form))
        many = np.add.reduceat(_changes(keys, form).astype(int), key_head) > 1
        many[0] |= crowded
        later = (docs > np.repeat(docs[head], np.diff(np.append(head, len(docs))))) | (place & 1).astype(bool)
        ask = np.repeat(many, np.diff(np.append(key_head, len(keys)))) & ~later
        keep = later | ask
        if last.shape[1]:
            keep[0] &= not told
        told = bool(ask[head[-1]]) or bool(later[head[-1]])
        crowded, last = bool(many[-1]), rows[:, head[-1:]]
        start, count = place >> _START & 0x7FFFFFFF, place >> _COUNT & 63
        yield pa.record_batch({
            "key": keys[keep], "doc_id": docs[keep], "start": start[keep].astype(np.int32),
            "windows": count[keep].astype(np.int32), "settled": later[keep]})


#: ``repeats`` has a bit for each window from ``start`` on; with ``a`` and ``b``, the hashes of one window, it is still open.
_FOUND = "doc_id long, start int, repeats long, a long, b long"


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes around each gram and mark windows that an earlier document has.

    The first and the last gram of a batch may have more rows elsewhere, so
    their windows not marked yet are returned with hashes, one for all equal
    ones, to be compared across batches.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        data, off = _bytes(pa.table([batch["part"]], ["part"])["part"])
        keys, docs, start = (batch[c].to_numpy() for c in ("key", "doc_id", "start"))
        row = np.repeat(np.arange(len(keys)), np.diff(off) - WINDOW + 1)
        bit = np.arange(len(row)) - np.searchsorted(row, row)
        suffixes = off[row] + bit
        hashes = PrefixHashes(data)
        # Equal windows hold the gram at the same place, so only such suffixes are compared.
        own = np.append(np.repeat(keys.view(np.uint64), np.diff(off)), np.zeros(WINDOW - GRAM + 1, np.uint64))
        grams = np.flatnonzero(mix(hashes.everywhere(GRAM)) == own)
        ahead = grams[np.searchsorted(grams, suffixes)] - suffixes
        group = np.searchsorted(keys, keys[row]) * WINDOW + ahead
        order, same = sort_suffixes(data, suffixes, group, WINDOW)
        head = np.flatnonzero(~same)
        owner = docs[row[order]]
        late = owner > np.repeat(np.minimum.reduceat(owner, head), np.diff(np.append(head, len(order))))
        repeats = np.zeros(len(keys), np.int64)
        np.bitwise_or.at(repeats, row[order[late]], np.int64(1) << bit[order[late]])
        some = np.flatnonzero(repeats)
        yield _found(docs[some], start[some], repeats[some])
        cut = order[~late]
        cut = cut[(keys[row[cut]] == keys[0]) | (keys[row[cut]] == keys[-1])]
        a, b = (mix(h.of(suffixes[cut], WINDOW)).view(np.int64) for h in (hashes, PrefixHashes(data, _BASES[1])))
        yield _found(docs[row[cut]], start[row[cut]], np.int64(1) << bit[cut], a, b)


def _found(docs: np.ndarray, start: np.ndarray, repeats: np.ndarray, a: np.ndarray | None = None, b: np.ndarray | None = None) -> pa.RecordBatch:
    hashes = [pa.nulls(len(docs), pa.int64()) if h is None else pa.array(h) for h in (a, b)]
    return pa.record_batch([pa.array(docs), pa.array(start), pa.array(repeats), *hashes], ["doc_id", "start", "repeats", "a", "b"])


def _across_batches(found: DataFrame) -> DataFrame:
    """Of windows returned with hashes, those that an earlier document has."""
    windows = found.where("a IS NOT NULL")
    first = windows.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    return windows.join(first, ["a", "b"]).where("doc_id > first").select("doc_id", "start", "repeats")


def sort_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by group, then by their first ``depth`` bytes.

    Returns their order, and which ones equal the one before them so far.
    Should a hash have called different bytes equal, the sort is repeated with
    another base.
    """
    bytes_at = np.lib.stride_tricks.sliding_window_view(data, depth)
    for base in _BASES:
        hashes = PrefixHashes(data, base)
        order = _merge_sort(data, hashes, starts, groups, depth)
        own = starts[order]
        same = np.zeros(len(order), bool)
        same[1:] = (groups[order[1:]] == groups[order[:-1]]) & (hashes.of(own[1:], depth) == hashes.of(own[:-1], depth))
        equal = np.flatnonzero(same)
        if all((bytes_at[own[e]] == bytes_at[own[e - 1]]).all() for e in np.array_split(equal, len(equal) // 100_000 + 1)):
            return order, same
    raise RuntimeError("suffixes with different bytes share all hashes")


def _merge_sort(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray, depth: int) -> np.ndarray:
    """Merge runs of 1, 2, 4, ... suffixes within every group, all groups at once."""
    order = np.argsort(groups, kind="stable")
    head = np.flatnonzero(_changes(groups[order]))
    size = np.diff(np.append(head, len(order)))
    begin, end, width = np.repeat(head, size), np.repeat(head + size, size), 1
    while width < size.max(initial=0):
        at = np.flatnonzero(end - begin > width)
        rank = at - begin[at]
        run = rank // width
        # Each suffix moves by the number of suffixes of the neighbouring run that go before it.
        low = np.minimum(begin[at] + (run ^ 1) * width, end[at])
        lo, hi = low.copy(), np.minimum(low + width, end[at])
        todo = np.flatnonzero(lo < hi)
        while len(todo):
            middle = (lo[todo] + hi[todo]) // 2
            sign = _compare(data, hashes, starts[order[middle]], starts[order[at[todo]]], depth)
            before = (sign < 0) | ((sign == 0) & (run[todo] % 2 == 1))
            lo[todo[before]], hi[todo[~before]] = middle[before] + 1, middle[~before]
            todo = todo[lo[todo] < hi[todo]]
        merged = order.copy()
        merged[begin[at] + run // 2 * 2 * width + rank % width + lo - low] = order[at]
        order, width = merged, width * 2
    return order


def _compare(data: np.ndarray, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """The sign of each comparison, decided by the first byte after the common ones."""
    equal = hashes.common(a, b, depth)
    last = np.minimum(equal, depth - 1)
    return np.where(equal == depth, 0, data[a + last].astype(np.int16) - data[b + last])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes under marked windows."""
    for table in slices(batches, "text"):
        data, off = _bytes(table["text"])
        n = int(off[-1])
        steps = np.zeros(n + 1, np.int32)
        cuts = table["cuts"].combine_chunks()
        if isinstance(cuts, pa.ChunkedArray):
            cuts = pa.concat_arrays(cuts.chunks)
        marks = cuts.flatten()
        if len(marks):
            start = marks.field("start").to_numpy() + np.repeat(off[:-1], np.diff(_list_offsets(cuts)))
            repeats = marks.field("repeats").to_numpy()
            for bit in range(_MOST_WINDOWS):
                at = start[repeats >> bit & 1 == 1] + bit
                np.add.at(steps, at, 1)
                np.add.at(steps, at + WINDOW, -1)
        gone = np.cumsum(steps[:n]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = off[:-1][off[:-1] < n]
        begins[edge] = gone[edge]
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[off])
        removed = total(gone)
        ends = np.concatenate([[0], np.cumsum(np.diff(off) - removed)]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(removed), [None, pa.py_buffer(ends), pa.py_buffer(data[:n][~gone].tobytes())])
        yield pa.record_batch([table["doc_id"].combine_chunks(), kept, pa.array(np.diff(off)), pa.array(removed), pa.array(total(begins))],
                              ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins among the flattened values; NULL is an empty list."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(sizes)])


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes each document of a folder loses to earlier documents, with a digest of the rest."""
    kept = remove_repeated_strings(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
