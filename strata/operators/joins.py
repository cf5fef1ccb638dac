"""Left lookups that stay balanced when many probe keys are NULL.

In a shuffled join every row with a NULL key hashes to the same partition,
so a table where a third of the keys are NULL sends a third of its rows to
one task although none of them can match.  ``left_lookup`` gives those rows
a spread-out substitute key (a hash of the row, deterministic so a retried
task shuffles identically) and guards the join condition with "the real key
is not NULL", so they still find no partner.  Hot non-NULL keys are left to
adaptive execution's skew-join splitting, which divides an oversized
partition of the probe side and replicates the matching lookup rows.

``number_lookup`` looks up numbers given in the order of other numbers, such as
surrogate keys by customer id.  Where ids lie close together, 64 of them fit one
small row, and every task gets all rows instead of a shuffle of the probe side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import materialize

#: Number of distinct substitute keys NULL probe keys are spread over.
NULL_SPREAD = 4096

#: Keys in one block of :func:`number_lookup`, by the bits of their place in it.
_PLACE_BITS = 6
#: The size of a lookup that every task may get, in blocks; a block with repeated keys counts for more.
MOST_BLOCKS = 500_000
#: Rows that a block with repeated keys may hold.
_MOST_IN_BLOCK = 1024


def left_lookup(
    left: DataFrame, key: str, right: DataFrame, right_key: str, spread_by: list[str], extra: Column | None = None
) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left[key] == right[right_key]`` (and ``extra``).

    ``spread_by`` are the probe columns hashed to spread NULL-key rows.
    Returns all columns of both sides except the helper columns.
    """
    key_type = left.schema[key].dataType
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(NULL_SPREAD))
    substitute: Column = bucket.cast("string") if isinstance(key_type, T.StringType) else bucket.cast(key_type)
    # The flag is shuffled instead of the key itself, which would go beside its copy.
    probe = left.withColumns({"_probe": F.coalesce(F.col(key), substitute), "_known": F.col(key).isNotNull()})
    cond = (F.col("_probe") == F.col(right_key)) & F.col("_known")
    if extra is not None:
        cond = cond & extra
    return probe.join(right, cond, "left").drop("_probe", "_known")


def number_lookup(left: DataFrame, key: str, right: DataFrame, right_key: str, value: str, spread_by: list[str]) -> DataFrame:
    """``left`` with ``value`` of the rows of ``right`` that have its key, as :func:`left_lookup` finds them.

    All three are whole numbers.  A block of keys that have one value each, rising
    by one from key to key, is kept as a bit for each key and the first value; other
    blocks list their rows.  If the blocks are too many, both sides are shuffled.
    """
    place = F.col(right_key).bitwiseAND(2**_PLACE_BITS - 1).cast("int")
    rows = right.select(F.shiftright(right_key, _PLACE_BITS).cast("bigint").alias("_block"), place.alias("place"), F.col(value).alias("value"))
    nth = F.row_number().over(Window.partitionBy("_block").orderBy("place", "value"))
    rise = F.col("value") - F.col("_nth")
    blocks = rows.where("_block IS NOT NULL").withColumn("_nth", nth).groupBy("_block").agg(
        F.bit_or(_bit(F.col("place"))).alias("_held"),
        F.min("value").alias("_first"),
        F.count("*").alias("_rows"),
        ((F.count(rise) == F.count("*")) & (F.min(rise) == F.max(rise))).alias("_rising"),
        F.collect_list(F.when(F.col("_nth") <= _MOST_IN_BLOCK, F.struct("place", "value"))).alias("_listed"),
    )
    regular = F.coalesce(F.col("_rising"), F.lit(False)) & (F.col("_rows") == F.bit_count("_held"))
    blocks = materialize(blocks.select("_block", "_held", "_first", F.when(~regular, F.col("_rows")).alias("_rows"),
                                       F.when(~regular, F.col("_listed")).alias("_listed")), "number_blocks")
    size = blocks.agg(F.count("*") + F.coalesce(F.sum("_rows"), F.lit(0)), F.coalesce(F.max("_rows"), F.lit(0))).first()
    if size[0] > MOST_BLOCKS or size[1] > _MOST_IN_BLOCK:
        pairs = right.select(F.col(right_key).alias("_key"), value).where("_key IS NOT NULL")
        return left_lookup(left, key, pairs, "_key", spread_by).drop("_key")
    found = left.join(F.broadcast(blocks), F.shiftright(key, _PLACE_BITS).cast("bigint") == F.col("_block"), "left")
    own = F.col(key).bitwiseAND(2**_PLACE_BITS - 1).cast("int")
    held = F.col("_held").bitwiseAND(_bit(own)) != 0
    ranked = F.when(held, F.col("_first") + F.bit_count(F.col("_held").bitwiseAND(F.bitwise_not(_bit(own, -1)))))
    if not size[1]:
        return found.withColumn(value, ranked).drop(*blocks.columns)
    listed = F.transform(F.filter("_listed", lambda row: row["place"] == own), lambda row: row["value"])
    return found.withColumn(value, F.explode_outer(F.when(F.col("_listed").isNull(), F.array(ranked)).otherwise(listed))).drop(*blocks.columns)


def _bit(place: Column, of: int = 1) -> Column:
    """``of`` moved up to a place: by default only the bit there, of -1 the bits from there on."""
    return F.call_function("shiftleft", F.lit(of).cast("bigint"), place)
