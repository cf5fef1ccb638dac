"""Exact distinct counts that add up over time.

``count(distinct ...)`` has to read the lines again for each period.  Here the
surrogate keys seen in a month are kept as bitmaps, 32,768 keys to one.  Bitmaps
of several months, or of the months already stored and a new delivery, are
merged by OR, and a quarter's or year's distinct count is the number of bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = ("month", "quarter", "year")


def monthly_keys(fact: DataFrame, key: str = "customer_key") -> DataFrame:
    """The keys on dated lines of each month: ``month``, ``bucket`` and ``keys``, a bitmap.

    Lines without a key do not count.  Dense keys fill few buckets.
    """
    seen = fact.where(F.col("order_date").isNotNull() & F.col(key).isNotNull())
    return seen.groupBy(F.trunc("order_date", "month").alias("month"), F.bitmap_bucket_number(key).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("keys"))


def merge_keys(bitmaps: DataFrame, period: str = "month") -> DataFrame:
    """Bitmaps of a longer period, or of several loads of the same months, from those of months."""
    return bitmaps.groupBy(F.trunc("month", period).alias("month"), "bucket").agg(F.bitmap_or_agg("keys").alias("keys"))


def distinct_by_period(bitmaps: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Distinct keys per month, quarter and year: ``period``, ``first_day`` and ``customers``."""
    counts = [
        merge_keys(bitmaps, period).groupBy(F.col("month").alias("first_day")).agg(F.sum(F.bitmap_count("keys")).alias("customers"))
        .select(F.lit(period).alias("period"), "first_day", "customers")
        for period in periods
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
