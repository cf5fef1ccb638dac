"""Mixing sources to target weights by balanced (cube-method) sampling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import BLANKS, slices, words_of
from strata.session import materialize

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a multiple of all text, and how often a text may repeat.
SHARE, MAX_REPEATS = 1.5, 2
#: Documents that one task balances at once.
BLOCK_ROWS = 5000

_UNITS = "doc_id long, source string, size long, source_size long, target double, copies int, chance double"


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_repeats: int = MAX_REPEATS, block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    Takes ``doc_id``, ``text`` and ``source``.  A document's size is its number
    of words.  Sources, ordered by code point with NULL last, get ``weights`` in
    turn and share ``share`` times all words by them; a source gives at most
    ``max_repeats`` times its words, and what it can't give is shared again.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken`` (words taken, repeats counted), one row for each
    row.  Every document of a source has the same expected number of copies.
    Its whole part is taken; for the rest, the cube method picks documents so
    that words and documents both meet their totals.  An empty or NULL text has
    size 0.  Reruns give the same mix; of equal rows, any may be the one picked.
    """
    sized = materialize(documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
                        .mapInArrow(_sizes, "doc_id long, source string, size long"), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()  # one row for each source
    shares = [(s, n, t, rows) for (s, n, t), rows in zip(
        _targets([(r[0], r[1]) for r in totals], weights, share, max_repeats), _rows_by_source(totals), strict=True)]
    plan = documents.sparkSession.createDataFrame(shares, "name string, source_size long, target double, n_rows long")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (sized.join(plan, F.expr("source <=> name"))
             .withColumn("copies", F.floor(expected + 1e-9).cast("int"))
             .withColumn("chance", F.greatest(F.lit(0.0), expected - F.col("copies"))))
    blocks = F.ceil(F.col("n_rows") / block_rows)
    balanced = _balance(units.withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), blocks))
                        .withColumn("last", blocks == 1), seed)
    done = []
    while True:
        balanced = materialize(balanced, "mix")
        done.append(balanced.where("chance IN (0, 1)"))
        # At most two documents of each block are open: they are balanced again.
        rest = balanced.where("chance NOT IN (0, 1)")
        left = {r[0]: r[1] for r in rest.groupBy("source").count().collect()}
        if not left:
            break
        seed += 1
        last = max(left.values()) <= block_rows
        blocks = F.lit(0) if last else F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(-(-max(left.values()) // block_rows)))
        balanced = _balance(rest.withColumn("block", blocks).withColumn("last", F.lit(last)), seed)
    out = done[0]
    for part in done[1:]:
        out = out.unionAll(part)
    copies = F.col("copies") + F.col("chance").cast("int")
    return out.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"))


def _in_order(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _rows_by_source(totals) -> list[int]:
    return [r[2] for r in sorted(totals, key=lambda r: _in_order(r[0]))]


def _targets(totals: list[tuple[str | None, int]], weights: Sequence[float], share: float,
             max_repeats: float) -> list[tuple[str | None, int, float]]:
    """Name, words and target of each source, in order."""
    totals = sorted(totals, key=lambda r: _in_order(r[0]))
    weight = [weights[i % len(weights)] for i in range(len(totals))]
    most = [float(max_repeats * n) for _, n in totals]
    budget, target, open_ = share * sum(n for _, n in totals), most[:], set(range(len(totals)))
    while open_:
        unit = (budget - sum(most[i] for i in range(len(totals)) if i not in open_)) / sum(weight[i] for i in open_)
        over = {i for i in open_ if unit * weight[i] > most[i]}
        if not over:
            for i in open_:
                target[i] = unit * weight[i]
            break
        open_ -= over
    return [(name, n, t) for (name, n), t in zip(totals, target, strict=True)]


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in slices(batches, "text"):
        counts = words_of(table["text"], BLANKS).counts.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks(), table["source"].combine_chunks(), pa.array(counts)], ["doc_id", "source", "size"])


def _balance(units: DataFrame, seed: int) -> DataFrame:
    def balance(table: pa.Table) -> pa.Table:
        # Large documents first: those left open at the end are small.
        order = np.lexsort((table["doc_id"].fill_null(-1).to_numpy(), -table["size"].to_numpy()))
        table = table.take(order)
        size, chance = table["size"].to_numpy(), table["chance"].to_numpy().copy()
        rng = np.random.default_rng([seed, table["block"][0].as_py(), len(size)])
        _fly(size.tolist(), chance, rng)
        if table["last"][0].as_py():
            _land(size, chance, table["chance"].to_numpy())
        table = table.set_column(table.column_names.index("chance"), "chance", pa.array(chance))
        return table.select([c.split()[0] for c in _UNITS.split(", ")])

    return units.groupBy("source", "block").applyInArrow(balance, _UNITS)


def _fly(size: list[int], chance: np.ndarray, rng: np.random.Generator) -> None:
    """Move chances to 0 or 1, three documents at a time, without changing the
    expected number of words or of documents; two documents at most stay open."""
    draws, held = iter(rng.random(len(size) + 1).tolist()), []
    for i in np.flatnonzero((chance > 0) & (chance < 1)).tolist():
        held.append([i, size[i], float(chance[i])])
        if len(held) < 3:
            continue
        (_, a, p), (_, b, q), (_, c, r) = held
        move = (b - c, c - a, a - b)  # keeps both sums
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - x) / m if m > 0 else -x / m for x, m in zip((p, q, r), move, strict=True) if m)
        down = min(x / m if m > 0 else (x - 1) / m for x, m in zip((p, q, r), move, strict=True) if m)
        step = up if next(draws) * (up + down) < down else -down
        for h, m in zip(held, move, strict=True):
            h[2] += step * m
            h[2] = 0.0 if h[2] < 1e-9 else 1.0 if h[2] > 1 - 1e-9 else h[2]
            chance[h[0]] = h[2]
        held = [h for h in held if 0 < h[2] < 1]


def _land(size: np.ndarray, chance: np.ndarray, before: np.ndarray) -> None:
    """Settle the last open documents by the choice nearest to the totals.

    A very long document can be among them; then taken documents are swapped
    for others, pair by pair, while that brings the words nearer to their total.
    """
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    if not len(open_):
        return
    words, docs = (size * (before - np.where((chance > 0) & (chance < 1), 0, chance))).sum(), chance[open_].sum()
    chance[open_] = min(product((0.0, 1.0), repeat=len(open_)),
                        key=lambda c: (abs((size[open_] * c).sum() - words), abs(sum(c) - docs)))
    free = np.flatnonzero((before > 0) & (before < 1))
    free = free[np.argsort(size[free], kind="stable")]
    missing = (size * (before - chance)).sum()
    while abs(missing) >= 0.5:
        taken, left = free[chance[free] == 1], free[chance[free] == 0]
        changes = []
        if len(taken) and len(left):
            # For every document left out, the taken one whose swap comes nearest.
            at = np.searchsorted(size[taken], size[left] - missing)
            near = taken[np.clip(np.stack([at - 1, at]), 0, len(taken) - 1)]
            after = np.abs(missing - (size[left] - size[near]))
            k, i = np.unravel_index(after.argmin(), after.shape)
            changes.append([near[k, i], left[i]])
        # Where no swap helps, one document more or less.
        changes += [[one] for one in free[np.abs(missing - size[free] * (1 - 2 * chance[free])).argsort(kind="stable")[:1]]]
        for change in changes:
            after = missing - (size[change] * (1 - 2 * chance[change])).sum()
            if abs(after) <= abs(missing) - 0.5:
                chance[change], missing = 1 - chance[change], after
                break
        else:
            return


def mix_to_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the mix takes each document of a folder."""
    mix = mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
