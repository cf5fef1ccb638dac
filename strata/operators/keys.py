"""Dense, ordered surrogate keys computed in parallel.

A global ``row_number()`` window puts every row in one task.  Instead:

1. identical rows are counted into one row with a ``copies`` weight (a
   partial aggregate, so even a huge group of copies collapses map-side);
2. the distinct rows are range-partitioned and sorted by the ordering
   columns (Spark samples the key space, so a heavy value range is split
   across tasks), a row with a few copies becomes that many rows again, each
   row takes its position inside its partition, and the result is written once
   to the shared checkpoint folder so positions never change;
3. per-partition copy totals (one row per partition, a size known before
   reading any data) give each partition's offset;
4. when no row has more than a few copies, a row's key is its partition's
   offset plus its position; otherwise a running sum of copies within the
   partition gives each row's first key and the row is expanded back to its
   copies with consecutive keys, a run of copies at a time, spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id: partition index above bit 33
_COPIES_AT_ONCE = 10_000
_FEW_COPIES = 16


def dense_keys(df: DataFrame, order: list[Column], key_name: str, label: str = "keys") -> DataFrame:
    """Number the rows of ``df`` 1..n by ``order`` (ties take consecutive keys).

    Returns a DataFrame with ``key_name`` (BIGINT) first, built on a
    materialised numbering.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    few = F.col("_copies") <= _FEW_COPIES
    placed = distinct.orderBy(*order).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.when(few, F.col("_copies")).otherwise(1)))).drop("_copy")
    placed = placed.withColumn("_copies", F.when(few, 1).otherwise(F.col("_copies")))
    tagged = materialize(placed.withColumn("_row_id", F.monotonically_increasing_id()), label)
    partition = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    totals = tagged.groupBy(partition.alias("_part")).agg(
        F.sum("_copies").alias("_rows"), F.max("_copies").alias("_most")
    )
    # One row per partition of the materialised data: a bounded, tiny table.
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    most = totals.agg(F.max("_most")).first()[0] or 1
    if most == 1:
        # Every copy has its own row, whose position inside the partition is its rank there.
        position = F.col("_row_id") - F.shiftleft(partition, _POSITION_BITS)
        keyed = tagged.withColumn("_part", partition).join(F.broadcast(offsets), "_part", "inner")
        return keyed.select((F.col("_offset") + position + 1).cast("bigint").alias(key_name), *cols)
    # Copies before this row within its partition (rows of one partition stay in one task).
    before = F.coalesce(
        F.sum("_copies").over(
            Window.partitionBy("_part").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    first = (
        tagged.withColumn("_part", partition)
        .join(F.broadcast(offsets), "_part", "inner")
        .withColumn("_first", F.col("_offset") + before + 1)
    )
    last = F.col("_copies") - 1
    runs = first.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(_COPIES_AT_ONCE).cast("bigint"))))
    expanded = runs.repartition("_first", "_from").withColumn(
        "_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + _COPIES_AT_ONCE - 1, last))))
    key = (F.col("_first") + F.col("_copy")).cast("bigint").alias(key_name)
    return expanded.select(key, *cols)


def next_in_order(df: DataFrame, key: str, order: list[Column], value: str, out: str, label: str = "next") -> DataFrame:
    """Add ``out``: ``value`` of the next row with the same ``key`` in ``order`` (NULL for the last).

    The distributed form of ``lead(value) over (partition by key order by ...)``:
    rows are numbered globally by (key, order) with :func:`dense_keys`, and
    each row is joined to the row numbered one higher when that row has the
    same key (NULL keys form one group).  The join is on a unique number, so
    a key holding a large share of the rows never lands in a single task.
    """
    numbered = dense_keys(df, [F.col(key).asc_nulls_first(), *order], "_pos", label)
    following = numbered.select((F.col("_pos") - 1).alias("_prev"), F.col(key).alias("_next_key"), F.col(value).alias(out))
    cond = (F.col("_pos") == F.col("_prev")) & F.col(key).eqNullSafe(F.col("_next_key"))
    return numbered.join(following, cond, "left").drop("_pos", "_prev", "_next_key")
