"""Quality selection by importance resampling.

Two generative models over hashed word n-grams, one of target text and one of
raw text, give every document an importance weight: how much likelier the
target model makes it.  A sample drawn in proportion to these weights, by
Gumbel top-k, is then distributed like the target text.

Both models are fitted on labelled documents, which are a sample of the raw
text.  Fitting the raw model on all text instead would hold it against a good
document that it has many copies without a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import (
    BLANKS, NON_ALNUM, Words, mix, shapes, slices, window_hashes, window_starts, word_hashes, words_of,
)
from strata.session import materialize

#: Both models have one probability for each of this many hash values.  With fewer, n-grams of
#: long clean texts often share one with a bad word.
BUCKETS = 1 << 22
#: Word beginnings of these lengths also count, as inflected words share them.
STEM_BYTES = (4, 5)
#: Text bytes handled at once; every word gives several n-grams.
SLICE_BYTES = 2 << 20
#: Longer texts are weighed in equal parts of at most this many bytes, and the worst part counts.
PART_BYTES = 4096
#: Labelled documents that the models are fitted on, at most.
MAX_LABELS = 200_000
#: Differences that chance explains, and those too small to tell texts apart, count as none.
MIN_CHI_SQUARE = 20.0
MIN_LOG_RATIO = 1.0
#: Every distinct n-gram speaks this much for the target, which spends less on odd ones.
ORDINARY = 0.002
#: Below 1, sampling keeps closer to the highest weights.
TEMPERATURE = 0.1
#: A document still counts as the target's kind if its log weight is not below this.
MIN_LOG_WEIGHT = -3.0


def resample(documents: DataFrame, labels: DataFrame, size: int | None = None, seed: int = 0,
             max_labels: int = MAX_LABELS, temperature: float = TEMPERATURE) -> DataFrame:
    """Draw the documents that are like the target documents.

    ``documents`` has ``doc_id`` (long) and ``text``; ``labels`` has ``doc_id``
    and ``target`` (boolean), of which a fixed sample of ``max_labels`` is used.
    Without ``size``, as many are drawn as the weights say are of the target's
    kind.  Returns the input's columns plus ``log_weight`` for the drawn documents.

    A text without words (NULL or blank) is never drawn, nor is a row without
    a ``doc_id``.  Repeated rows share one draw.  Without labels, or with
    labels of one kind only, every weight is 1.  The same input gives the same
    sample.
    """
    names = [c for c in documents.columns if c != "log_weight"]
    scored = score(documents, labels, max_labels).select("doc_id", "log_weight")
    noise = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(2.0**53)
    keys = materialize(scored.where("log_weight IS NOT NULL AND doc_id IS NOT NULL").withColumn(
        "draw", F.col("log_weight") / temperature - F.log(-F.log(noise))), "weights")
    if size is None:
        size = keys.where(F.col("log_weight") >= MIN_LOG_WEIGHT).count()
    bound = _kth_largest(keys, "draw", size)
    drawn = keys.where(F.col("draw") >= bound).select("doc_id", "log_weight").distinct()
    return documents.select(names).join(drawn, "doc_id").select(*names, "log_weight")


def score(documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every document; NULL for a text without words.

    Weights end at 1 (a log of 0), so a long text does not outweigh a short one.
    A long text weighs as much as its worst part, so that no amount of ordinary
    text makes up for a bad passage.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = (labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min(F.coalesce("target", F.lit(False))).alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    labelled = docs.join(F.broadcast(known), "doc_id").select("text", "good")
    counts = (labelled.mapInArrow(_count, "bucket int, good long, raw long")
              .groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("raw").alias("raw")))
    return docs.mapInArrow(_score(*_log_ratios(materialize(counts, "counts"))), "doc_id long, log_weight double")


def _features(table: pa.Table, first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows and buckets of the distinct n-grams of each text: bare lower-case
    words, their pairs and first letters, pairs of word shapes, and a word said
    three times on end.  With the number of each text's ``first`` part, parts
    stand for rows."""
    bare = words_of(table["text"], NON_ALNUM, lower=True)
    written = words_of(table["text"], BLANKS)
    bare_rows, written_rows = (w.rows if first is None else _parts(w, first) for w in (bare, written))
    written = shapes(written, BLANKS)
    single, shape, parts = word_hashes(bare), mix(word_hashes(written) + np.uint64(1)), []
    for words, rows, hashes in ((bare, bare_rows, single), (written, written_rows, shape)):
        at = window_starts(words, 2)
        parts += [(rows, hashes), (rows[at], window_hashes(hashes, 2)[at])]
    for size in STEM_BYTES:
        stems = replace(bare, ends=np.minimum(bare.ends, bare.starts + size))
        parts.append((bare_rows, mix(word_hashes(stems) + np.uint64(size))))
    at = window_starts(bare, 3)
    at = at[(single[at] == single[at + 1]) & (single[at] == single[at + 2])]
    parts.append((bare_rows[at], np.zeros(len(at), np.uint64)))
    both = np.concatenate([(rows.astype(np.uint64) * np.uint64(BUCKETS) + hashes % np.uint64(BUCKETS)) for rows, hashes in parts])
    both.sort()
    both = both[np.append(True, both[1:] != both[:-1])].astype(np.int64) if len(both) else both.astype(np.int64)
    return both // BUCKETS, both % BUCKETS


def _parts(words: Words, first: np.ndarray) -> np.ndarray:
    """The part of its text that each word begins in."""
    rows = words.rows
    size = np.diff(words.offsets).astype(np.int64)[rows]
    return first[rows] + (words.starts - words.offsets[rows]).astype(np.int64) * np.diff(first)[rows] // size


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each kind that hold each n-gram; bucket -1 counts all documents."""
    good, raw = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, np.int64)
    for table in slices(batches, "text", SLICE_BYTES):
        rows, buckets = _features(table)
        is_good = table["good"].to_numpy()
        raw[:-1] += np.bincount(buckets, minlength=BUCKETS)
        good[:-1] += np.bincount(buckets[is_good[rows]], minlength=BUCKETS)
        raw[-1] += len(is_good)
        good[-1] += is_good.sum()
    used = np.flatnonzero(raw)
    names = np.where(used == BUCKETS, -1, used).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(good[used]), pa.array(raw[used])], ["bucket", "good", "raw"])


def _log_ratios(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that tell the models apart, and by how much; only these reach the driver."""
    totals = counts.where("bucket = -1").first()
    if not totals or not totals.good:
        return np.zeros(0, np.int64), np.zeros(0)
    seen, due = F.col("good"), F.col("raw") * F.lit(totals.good / totals.raw)
    ratio = F.log((seen + 0.5) / (due + 0.5))
    real = (F.pow(seen - due, F.lit(2.0)) / due >= MIN_CHI_SQUARE) & (F.abs(ratio) >= MIN_LOG_RATIO)
    found = counts.where("bucket >= 0").where(real).select("bucket", ratio.alias("ratio")).toPandas()
    return found.bucket.to_numpy(np.int64), found.ratio.to_numpy(float)


def _score(known: np.ndarray, values: np.ndarray):
    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = np.zeros(BUCKETS, np.float32)
        ratios[known] = values
        for table in slices(batches, "text", SLICE_BYTES):
            size = pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy().astype(np.int64)
            first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-size // PART_BYTES)))])
            parts, buckets = _features(table, first)
            n = first[-1]
            found = np.bincount(parts, minlength=n)
            weight = np.bincount(parts, ratios[buckets], n) + ORDINARY * found * (len(known) > 0)
            weight, empty = np.minimum.reduceat(weight, first[:-1]), np.add.reduceat(found, first[:-1]) == 0
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].combine_chunks(), pa.array(np.minimum(weight, 0.0), mask=empty)], ["doc_id", "log_weight"])

    return score_texts


def _kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value, found by counting in ever narrower bins."""
    low, high, above = *df.agg(F.min(column), F.max(column)).first(), 0
    if k <= 0 or low is None:
        return float("inf")
    while low < high:
        width = (high - low) / bins
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        inside = df.where(F.col(column).between(low, high)).groupBy(slot.alias("slot")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(inside, key=lambda r: -r.slot):
            if above + row.n >= k:
                break
            above += row.n
        if (row.low, row.high) == (low, high):
            break
        low, high = row.low, row.high
    return low


def select_clean_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of a folder that are like those labelled good and not toxic."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").selectExpr("doc_id", "quality = 1 AND toxic = 0 AS target")
    drawn = resample(documents.select("doc_id", "text"), labels).drop("text")
    return drawn.select("doc_id", "log_weight", F.lit(True).alias("kept"))
