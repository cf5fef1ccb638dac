"""Removal of passages that repeat word for word across documents.

Reference documents are indexed by non-overlapping blocks of words, and every
rolling window of all documents probes that index.  A repeat of 13 words holds
a whole 7-word block wherever it starts, so no repeat is missed.  Hits are then
extended to full windows, and the words of later copies are removed.

Hashes travel packed, many to a row, in groups by hash and back in groups by
document.  The size of a group falls as their number grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import (
    BLANKS, Words, mix, slices, table_slices, window_hashes, window_starts, word_hashes, words_of,
)

WINDOW_WORDS = 13
#: The longest block of which every window holds a whole one.
BLOCK_WORDS = (WINDOW_WORDS + 1) // 2

_PACKED = "part int, ids binary, keys binary"
_SENT = "part int, settled boolean, ids binary, keys binary"


def remove_repeats(documents: DataFrame, groups: int | None = None) -> DataFrame:
    """Remove words covered by a 13-word window that an earlier document also has.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Words are
    separated by ASCII white space and compared as they are; "earlier" means a
    smaller ``doc_id``.  Windows are judged on the texts as given.  Returns
    ``doc_id``, ``text`` (the words left, joined by one space), ``n_words`` and
    ``n_removed``, one row for each row.  A NULL text has no words.  A row
    without a ``doc_id`` is neither searched nor matched and keeps its words;
    rows with equal ids do not remove each other's words.

    ``groups`` is the number of groups that hashes and documents are dealt to
    (by default one for each shuffle partition); a task holds one at a time.  Each
    group sends one row to each other at most, as many as a shuffle has blocks.
    ``documents`` should be a stored table, whose rows come in the same order
    when a lost task runs again.
    """
    spark = documents.sparkSession
    groups = _prime(groups or int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dealt = docs.withColumn("part", F.coalesce(F.pmod("doc_id", F.lit(groups)), F.lit(0)).cast("int"))

    probes = docs.where("doc_id IS NOT NULL").mapInArrow(_probe(groups), _SENT)
    blocks = probes.groupBy("part").applyInArrow(_shared_blocks(groups), _PACKED)
    windows = (dealt.groupBy("part").cogroup(blocks.groupBy("part"))
               .applyInArrow(_extend(groups), _SENT))
    copies = windows.groupBy("part").applyInArrow(_later_copies(groups), _PACKED)
    return (dealt.groupBy("part").cogroup(copies.groupBy("part"))
            .applyInArrow(_remove, "doc_id long, text string, n_words long, n_removed long"))


def _prime(n: int) -> int:
    """The smallest prime from ``n`` on, so that ids with a common factor still spread."""
    n = max(n, 2)
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def _packed(part: np.ndarray, ids: np.ndarray, keys: np.ndarray, settled: bool | None = None) -> pa.Table:
    """One row for each part, with its ids and keys as binary values."""
    order = np.lexsort((ids, part))
    part, ids, keys = part[order], ids[order], keys[order]
    at = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, int)
    ends = np.append(at[1:], len(part))[: len(at)]
    columns = {"part": pa.array(part[at].astype(np.int32))}
    if settled is not None:
        columns["settled"] = pa.array(np.full(len(at), settled))
    columns["ids"] = pa.array([_shrink(ids[a:b]) for a, b in zip(at, ends, strict=True)], pa.binary())
    columns["keys"] = pa.array([keys[a:b].tobytes() for a, b in zip(at, ends, strict=True)], pa.binary())
    return pa.table(columns)


def _shrink(ids: np.ndarray) -> bytes:
    """The first of ascending ids, then the steps between them in as few bytes as the largest needs."""
    steps = np.diff(ids, prepend=ids[:1]).view(np.uint64)
    return ids[:1].tobytes() + steps.astype(np.min_scalar_type(steps.max())).tobytes()


def _unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    ids, keys = [np.zeros(0, np.int64)], [np.zeros(0, kind)]
    for packed, own in zip(table["ids"].to_pylist(), table["keys"].to_pylist(), strict=True):
        keys.append(np.frombuffer(own, kind))
        steps = np.frombuffer(packed, f"<u{(len(packed) - 8) // len(keys[-1])}", offset=8)
        ids.append(np.frombuffer(packed, np.int64, 1) + np.cumsum(steps, dtype=np.uint64).view(np.int64))
    return np.concatenate(ids), np.concatenate(keys)


def _part_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)


def _heads(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for c in sorted_columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _block_keys(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all rolling block windows, their hashes, and which are index blocks."""
    at = window_starts(words, BLOCK_WORDS)
    hashes = window_hashes(word_hashes(words), BLOCK_WORDS)[at]
    return at, hashes, (at - words.first[words.rows[at]]) % BLOCK_WORDS == 0


def _probe(groups: int):
    """Send each document's distinct block hashes, with a bit for index blocks.

    A hash that several documents of a slice share, one of them as an index
    block, is settled there: those documents' hits go to groups of their own
    and one document stands for them, so a passage in very many documents
    does not fill one group.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches, "text"):
            words = words_of(table["text"], BLANKS)
            at, hashes, block = _block_keys(words)
            ids = table["doc_id"].to_numpy()[words.rows[at]]
            order = np.lexsort((ids, hashes))
            hashes, ids, block = hashes[order], ids[order], block[order]
            if not len(hashes):
                continue
            own = np.flatnonzero(_heads(hashes, ids))
            block = np.maximum.reduceat(block, own)
            hashes, ids = hashes[own], ids[own]
            head = np.flatnonzero(_heads(hashes))
            size = np.diff(np.append(head, len(hashes)))
            indexed = np.maximum.reduceat(block, head)
            settled = np.repeat((size > 1) & indexed, size)
            keys = (hashes.astype(np.uint32) & np.uint32(0xFFFFFFFE)) | np.where(settled, True, block)
            if settled.any():
                spread = mix(ids[settled].view(np.uint64) ^ hashes[settled])
                yield from _packed(_part_of(spread, groups), ids[settled], keys[settled], True).to_batches()
            first = np.zeros(len(hashes), bool)
            first[head] = True
            keep = first | ~settled
            yield from _packed(_part_of(hashes[keep], groups), ids[keep], keys[keep], False).to_batches()

    return probe


def _shared_blocks(groups: int):
    """For each document, the block hashes that it shares with another document."""

    def shared(table: pa.Table) -> pa.Table:
        done = table["settled"].to_numpy()
        ids, keys = _unpacked(table.filter(pa.array(~done)), np.uint32)
        order = np.lexsort((ids, keys))
        ids, keys = ids[order], keys[order]
        block, keys = (keys & np.uint32(1)).astype(bool), keys >> np.uint32(1)
        hits = np.zeros(0, int)
        if len(keys):
            head = np.flatnonzero(_heads(keys))
            size = np.diff(np.append(head, len(keys)))
            differ = np.maximum.reduceat(ids, head) != np.minimum.reduceat(ids, head)
            hits = np.repeat(differ & np.maximum.reduceat(block, head), size)
        more, own = _unpacked(table.filter(pa.array(done)), np.uint32)
        ids, keys = np.concatenate([ids[hits], more]), np.concatenate([keys[hits], own >> np.uint32(1)])
        return _packed(ids % groups, ids, keys)

    return shared


def _found(ids: np.ndarray, keys: np.ndarray, hit_ids: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Which pairs of id and key are among the hits."""
    salt = lambda i: mix(i.view(np.uint64))
    return np.isin(salt(ids) ^ mix(keys.astype(np.uint64)), salt(hit_ids) ^ mix(hits.astype(np.uint64)))


def _ids(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document ids, and which are not NULL."""
    column = table["doc_id"]
    return column.fill_null(0).to_numpy(), column.is_valid().to_numpy()


def _extend(groups: int):
    """Extend block hits to windows and send those windows' hashes.

    A window is a candidate if a whole shared block lies in it.  Within a
    slice only the smallest document asks on; the others' copies are settled.
    """

    def extend(docs: pa.Table, blocks: pa.Table) -> pa.Table:
        hit_ids, hits = _unpacked(blocks, np.uint32)
        sent = [pa.table({"part": pa.array([], pa.int32()), "settled": pa.array([], pa.bool_()), "ids": pa.array([], pa.binary()), "keys": pa.array([], pa.binary())})]
        for table in table_slices(docs, "text") if len(hits) else ():
            words = words_of(table["text"], BLANKS)
            all_ids, known = _ids(table)
            at, hashes, _ = _block_keys(words)
            rows = words.rows
            hit = np.zeros(len(words.starts) + WINDOW_WORDS, np.int64)
            hit[at] = _found(all_ids[rows[at]], hashes.astype(np.uint32) >> np.uint32(1), hit_ids, hits) & known[rows[at]]
            total = np.concatenate([[0], np.cumsum(hit)])
            at = window_starts(words, WINDOW_WORDS)
            at = at[total[at + WINDOW_WORDS - BLOCK_WORDS + 1] > total[at]]
            if not len(at):
                continue
            ids, keys = all_ids[rows[at]], _window_keys(words, at)
            order = np.lexsort((ids, keys["b"], keys["a"]))
            ids, keys = ids[order], keys[order]
            own = _heads(keys["a"], keys["b"], ids)
            ids, keys = ids[own], keys[own]
            first = _heads(keys["a"], keys["b"])
            sent.append(_packed(_part_of(keys["a"][first], groups), ids[first], keys[first], False))
            if not first.all():
                spread = mix(ids[~first].view(np.uint64) ^ keys["a"][~first])
                sent.append(_packed(_part_of(spread, groups), ids[~first], keys[~first], True))
        return pa.concat_tables(sent)

    return extend


_WINDOW = np.dtype([("a", "<u8"), ("b", "<u4")])


def _window_keys(words: Words, at: np.ndarray) -> np.ndarray:
    """96-bit hashes of the windows that start at ``at``."""
    hashes, keys = word_hashes(words), np.zeros(len(at), _WINDOW)
    keys["a"] = window_hashes(hashes, WINDOW_WORDS)[at]
    keys["b"] = window_hashes(mix(hashes + np.uint64(0xD6E8FEB86659FD93)), WINDOW_WORDS)[at]
    return keys


def _later_copies(groups: int):
    """For each document, the windows that a document with a smaller id also has."""

    def later(table: pa.Table) -> pa.Table:
        done = table["settled"].to_numpy()
        ids, keys = _unpacked(table.filter(pa.array(~done)), _WINDOW)
        more, own = _unpacked(table.filter(pa.array(done)), _WINDOW)
        order = np.lexsort((ids, keys["b"], keys["a"]))
        ids, keys = ids[order], keys[order]
        head = np.flatnonzero(_heads(keys["a"], keys["b"]))
        late = ids > np.repeat(ids[head], np.diff(np.append(head, len(ids))))
        ids, keys = np.concatenate([ids[late], more]), np.concatenate([keys["a"][late], own["a"]])
        return _packed(ids % groups, ids, keys)

    return later


def _remove(docs: pa.Table, copies: pa.Table) -> pa.Table:
    hit_ids, hits = _unpacked(copies, np.uint64)
    out = []
    for table in table_slices(docs, "text"):
        words = words_of(table["text"], BLANKS)
        ids, known = _ids(table)
        gone = np.zeros(len(words.starts) + 1, np.int64)
        if len(hits):
            at = window_starts(words, WINDOW_WORDS)
            rows = words.rows[at]
            at = at[_found(ids[rows], window_hashes(word_hashes(words), WINDOW_WORDS)[at], hit_ids, hits) & known[rows]]
            np.add.at(gone, at, 1)
            np.add.at(gone, at + WINDOW_WORDS, -1)
        gone = np.cumsum(gone[:-1]) > 0
        removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
        texts = []
        for row in range(table.num_rows):
            lo, hi = words.first[row], words.first[row + 1]
            own = words.data[words.starts[lo] : words.ends[hi - 1]].tobytes().split() if hi > lo else []
            if removed[row + 1] > removed[row]:
                own = [own[i] for i in np.flatnonzero(~gone[lo:hi]).tolist()]
            texts.append(b" ".join(own))
        out.append(pa.table({
            "doc_id": table["doc_id"].combine_chunks(), "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(words.counts.astype(np.int64)), "n_removed": pa.array(np.diff(removed)),
        }))
    return pa.concat_tables(out) if out else pa.table({
        "doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string()),
        "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words each document of a folder loses to earlier documents, with a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
