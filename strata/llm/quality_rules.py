"""Quality rules whose limits adapt to each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import BLANKS, mix, slices, window_hashes, window_starts, word_hashes, words_of
from strata.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

#: Measures with a limit: the expression, and how far above the usual range a value may lie at least.
MEASURES = {
    "symbols": ("n_symbols / n_words", 0.1),
    "dup_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.45),
    "repeats": ("n_repeat_words / n_words", 0.4),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.3),
    "word_length": ("word_chars / n_words", 5.0),
}
#: Groups with fewer documents take the limits of their language.
MIN_GROUP = 200
#: A limit lies this many ranges between the lower quartile and the median above the median.
SPREADS = 8.0

_COUNTS = ("doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
           "n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long")


def apply_rules(documents: DataFrame, min_group: int = MIN_GROUP, spreads: float = SPREADS) -> DataFrame:
    """Measure every document and judge it against its language and source.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``.  Two rules are fixed:
    a text fails with fewer than 50 words, or with more than half of its words
    in 3-word windows that it repeats (``base_failed``).  For every other
    measure the limit comes from quantile sketches: one sketch for each
    language and source, merged to one for each language, which serves groups
    too small for limits of their own.  The lower half of a group sets its
    limit, so junk in the upper half does not raise it.

    Returns the measures, ``base_failed`` and ``kept``, one row for each row.
    NULL languages and sources are groups like any other; a NULL or blank text
    has no words and fails.
    """
    columns = [F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("lang", "source", "text"))]
    measured = materialize(documents.select(columns).mapInArrow(_measure, _COUNTS), "measures")
    limits = quality_limits(measured, min_group, spreads)
    judged = measured.alias("m").join(limits.alias("l"), F.expr("m.lang <=> l.lang AND m.source <=> l.source"), "left")
    within = F.lit(True)
    for name, (measure, _) in MEASURES.items():
        within &= F.coalesce(F.expr(measure) <= F.col(f"max_{name}"), F.lit(True))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.select("m.*", failed.alias("base_failed"), (~failed & within).alias("kept"))


def quality_limits(measured: DataFrame, min_group: int = MIN_GROUP, spreads: float = SPREADS) -> DataFrame:
    """``max_*`` limits for each language and source, from mergeable sketches."""
    worded = measured.where("n_words > 0")
    groups = worded.groupBy("lang", "source").agg(F.count("*").alias("n"), *(
        F.kll_sketch_agg_double(F.expr(measure).cast("double")).alias(name) for name, (measure, _) in MEASURES.items()))
    groups = materialize(groups, "sketches")  # one row for each language and source
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(f"{name}_all") for name in MEASURES))
    both = groups.alias("g").join(languages.alias("a"), F.expr("g.lang <=> a.lang"))
    own = F.col("n") >= min_group
    return both.select("g.lang", "g.source", *(
        _limit(F.when(own, F.col(name)).otherwise(F.col(f"{name}_all")), margin, spreads).alias(f"max_{name}")
        for name, (_, margin) in MEASURES.items()))


def _limit(sketch: Column, margin: float, spreads: float) -> Column:
    low, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.5))
    return middle + F.greatest(F.lit(margin), spreads * (middle - low))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blank = BLANKS
    symbol, follows = np.isin(np.arange(256), list(SYMBOLS)), (np.arange(256) & 0xC0) == 0x80
    capital = np.isin(np.arange(256), np.arange(0x41, 0x5B))
    for table in slices(batches, "text"):
        words = words_of(table["text"], blank)
        data = words.data[: words.offsets[-1]]
        count = lambda marked: np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[words.offsets])
        raw = data.tobytes()
        lines, copies = np.zeros((2, table.num_rows), np.int64)
        for row in np.flatnonzero(words.counts):
            own = [x for x in raw[words.offsets[row] : words.offsets[row + 1]].split(b"\n") if x.strip()]
            lines[row], copies[row] = len(own), len(own) - len(set(own))
        values = [words.counts.astype(np.int64), count(~(blank | follows)[data]), count(symbol[data]),
                  copies, _repeated_words(words), lines, count(capital[data])]
        yield pa.RecordBatch.from_arrays(
            [*(table[c].combine_chunks() for c in ("doc_id", "lang", "source")), *map(pa.array, values)],
            [c.split()[0] for c in _COUNTS.split(", ")])


def _repeated_words(words) -> np.ndarray:
    """Words of each row that lie in a 3-word window found twice or more in it."""
    at = window_starts(words, 3)
    rows = words.rows[at]
    keys = window_hashes(word_hashes(words), 3)[at] ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[at[repeated] + k] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered, dtype=np.int64)])[words.first])


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict for every document of a folder."""
    judged = apply_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lang", "source")
