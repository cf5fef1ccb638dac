"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.llm.words import BLANKS, slices, words_of
from strata.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
#: A fingerprint is cut into this many blocks.  Two that differ in at most
#: MAX_BITS bits agree on all but MAX_BITS of them, so each set of the others is a key.
BLOCKS = 5
#: Reference fingerprints whose distances describe every fingerprint.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
#: Groups up to this size compare neighbours at every offset; larger ones grow clusters.
SMALL_GROUP = 16
_CHUNK = 1 << 16


def near_copies(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and name the group of near copies it is in.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links of at most three differing bits.

    The fingerprint's bit is 1 where more than half of the 3-word shingles'
    XXH64 values have it set.  A shorter text is one shingle; a NULL or blank
    text has fingerprint zero and is linked like any other.  A row without a
    ``doc_id`` keeps a NULL ``component_id`` unless its fingerprint is near
    that of a row with one.  Repeated rows are returned as often as they come.
    """
    prints = materialize(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    # Copies share a fingerprint: only distinct ones are compared.
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = _links(distinct.select("bits"))
    # Components of fingerprints, then the smallest document of each.
    groups = connected_components(links).withColumnRenamed("node", "bits")
    labelled = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("bits", "component_id")
    return (prints.join(named, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh64_intdigest
    for table in slices(batches, "text"):
        words = words_of(table["text"], BLANKS, lower=True)
        bits = np.zeros(table.num_rows, np.uint64)
        for row in np.flatnonzero(words.counts):
            lo, hi = words.first[row], words.first[row + 1]
            starts, ends = words.starts[lo:hi], words.ends[lo:hi]
            text = b" ".join(words.data[starts[0] : ends[-1]].tobytes().split())
            # Word boundaries after every run of blanks has become one space.
            ends = np.cumsum(ends - starts + 1) - 1
            starts = ends - (words.ends[lo:hi] - words.starts[lo:hi])
            size = min(SHINGLE_WORDS, hi - lo)
            spans = zip(starts[: len(starts) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
            values = np.fromiter((digest(text[a:b], 42) for a, b in spans), np.uint64, len(ends) - size + 1)
            ones = np.zeros(64, np.int64)
            for at in range(0, len(values), _CHUNK):
                part = values[at : at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
                ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            bits[row] = np.packbits(2 * ones > len(values), bitorder="little").view("<u8")[0]
        yield pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks(), pa.array(bits.view(np.int64))], ["doc_id", "bits"])


def _links(prints: DataFrame) -> DataFrame:
    """Links that join all distinct fingerprints at most MAX_BITS apart.

    Every two such fingerprints meet in a group that shares a key.  There a
    link is only left out when other links already connect the two.
    """
    edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
    masks = [sum(((1 << int(edges[b + 1])) - (1 << int(edges[b]))) for b in kept)
             for kept in combinations(range(BLOCKS), BLOCKS - MAX_BITS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)))
    return (prints.select("bits", F.explode(keys).alias("k")).select("k.mask", "k.key", "bits")
            .repartition("mask", "key").sortWithinPartitions("mask", "key", "bits")
            .mapInArrow(_link_groups, "a long, b long"))


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros((3, 0), np.int64)  # rows of a group that may go on in the next batch
    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
        same = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1]) if rows.size else np.zeros(0, bool)
        done = len(same) - int(same.sum())
        yield _linked(rows[:, :done])
        held = rows[:, done:]
    yield _linked(held)


def _linked(rows: np.ndarray) -> pa.RecordBatch:
    bits = rows[2].view(np.uint64)
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(new)))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    small = np.repeat((size > 1) & (size <= SMALL_GROUP), size)
    table = np.zeros((0, len(PIVOTS)), np.int8)
    if small.any():
        at = np.flatnonzero(small)
        table = _distances(bits[at])
        group = np.repeat(start, size)[at]
        for step in range(1, SMALL_GROUP):
            i = np.flatnonzero(group[step:] == group[:-step])
            if not len(i):
                break
            i = i[np.abs(table[i] - table[i + step]).max(axis=1) <= MAX_BITS]
            i = i[np.bitwise_count(bits[at[i]] ^ bits[at[i + step]]) <= MAX_BITS]
            left.append(at[i])
            right.append(at[i + step])
    for g in np.flatnonzero(size > SMALL_GROUP):
        a, b = _grow(bits[start[g] : start[g] + size[g]])
        left.append(a + start[g])
        right.append(b + start[g])
    a, b = np.concatenate(left), np.concatenate(right)
    return pa.RecordBatch.from_arrays([pa.array(rows[2][a]), pa.array(rows[2][b])], ["a", "b"])


def _grow(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect each cluster of a group: every fingerprint in turn
    takes in those near it that no cluster has yet, so a dense group of n
    costs about n comparisons and gives fewer than n links."""
    table, free = _distances(bits), np.arange(len(bits))
    left, right, waiting = [], [], []
    while len(free):
        if waiting:
            at = waiting.pop()
        else:
            at, free = free[0], free[1:]
        near = free[np.abs(table[free] - table[at]).max(axis=1) <= MAX_BITS]
        near = near[np.bitwise_count(bits[near] ^ bits[at]) <= MAX_BITS]
        if len(near):
            left.append(np.full(len(near), at))
            right.append(near)
            waiting.extend(near.tolist())
            free = np.setdiff1d(free, near, assume_unique=True)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def _distances(bits: np.ndarray) -> np.ndarray:
    """Each fingerprint's distances to the pivots.  Two fingerprints' distances
    to any pivot differ by no more than the two themselves do."""
    return np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents of a folder."""
    return near_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
