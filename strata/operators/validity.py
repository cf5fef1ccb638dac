"""Values that are valid for a time, looked up by day without a range join.

Joining days to the versions that cover them on the key alone pairs every day
of a key with all of its versions.  Instead, a version's days are cut into
aligned blocks of 1, 32, 1024, ... days, at most 62 of each length.  A day lies
in one block of each length, so versions are found by equality, and each block
keeps the winning version only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block is this many times as long as the next shorter one.
WIDTH = 32
#: Lengths of blocks; the longest ones hold about 2,900 years.
LEVELS = 5
#: Days from 0001-01-01 to 1970-01-01, so day numbers are never negative.
EPOCH = 719_162
#: The end of the last block that any date lies in.
NO_END = 4 * WIDTH ** (LEVELS - 1)


def _day(date: Column) -> Column:
    return F.unix_date(date).cast("bigint") + EPOCH


def _numbers(first: Column, end: Column) -> Column:
    """Whole numbers from ``first`` up to but not including ``end``."""
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _named(blocks: Column, level: int) -> Column:
    return F.transform(blocks, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block")))


def blocks_of(day: Column) -> Column:
    """The block of each length that a date lies in."""
    return F.array(*(F.struct(F.lit(n).alias("level"), F.floor(_day(day) / WIDTH**n).alias("block")) for n in range(LEVELS)))


def blocks_covering(start: Column, end: Column) -> Column:
    """Blocks that together hold the days from ``start`` to ``end``, each day once; a NULL ``end`` is open."""
    first, stop = _day(start), F.coalesce(_day(end) + 1, F.lit(NO_END).cast("bigint"))
    found = []
    for n in range(LEVELS):
        size, longer = WIDTH**n, WIDTH ** (n + 1)
        low, high = F.ceil(first / size), F.floor(stop / size)
        # Whole longer blocks inside leave only the edges to blocks of this length.
        inner_low, inner_high = F.ceil(first / longer), F.floor(stop / longer)
        numbers = _numbers(low, high)
        if n < LEVELS - 1:
            edges = F.concat(_numbers(low, inner_low * WIDTH), _numbers(inner_high * WIDTH, high))
            numbers = F.when(inner_low < inner_high, edges).otherwise(numbers)
        found.append(_named(numbers, n))
    return F.concat(*found)


def latest_valid(days: DataFrame, key: str, day: str, versions: DataFrame) -> DataFrame:
    """Add ``version``: the start and value of the latest-starting version that covers each day.

    ``days`` has one row for each ``key`` and ``day``; ``versions`` has
    ``key``, ``start``, ``end`` (NULL: still valid) and ``value``.  Of versions
    with the same start the highest value wins.  ``version`` is NULL where no
    version covers the day, and for NULL keys.
    """
    best = (
        versions.where("key IS NOT NULL AND start IS NOT NULL")
        .select("key", F.struct("start", "value").alias("version"), F.inline(blocks_covering(F.col("start"), F.col("end"))))
        .groupBy("key", "level", "block").agg(F.max("version").alias("version"))
    )
    asked = days.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(day).alias("_day"), F.inline(blocks_of(F.col(day))))
    found = asked.join(best, ["key", "level", "block"]).groupBy("key", "_day").agg(F.max("version").alias("version"))
    return days.join(found, (F.col(key) == F.col("key")) & (F.col(day) == F.col("_day")), "left").drop("key", "_day")
