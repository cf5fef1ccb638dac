"""Column expressions shared by the cleansing rules, the star and the analyses.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.  Integer semantics follow the warehouse's conventions:
division and means of whole numbers truncate toward zero, and calendar
differences count boundaries rather than elapsed time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(col(c))


def match_key(c: ColumnOrName) -> Column:
    """Normalise a business key for equality: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(col(c)))


def int_div(num: ColumnOrName, den: ColumnOrName, wide: bool = True) -> Column:
    """Whole-number division truncating toward zero, as BIGINT.

    NULL when either side is NULL or the divisor is 0.  ``n - n % d`` is an
    exact multiple of ``d`` (the remainder keeps the dividend's sign), so the
    quotient is exact.  ``wide`` computes in DECIMAL(38,0) for sums of any
    size; ``wide=False`` uses LONG/DOUBLE arithmetic, exact for operands below
    2**53 (per-line INT columns) and cheaper.
    """
    kind = "decimal(38,0)" if wide else "bigint"
    n = col(num).cast(kind)
    d = F.nullif(col(den).cast(kind), F.lit(0).cast(kind))
    return ((n - n % d) / d).cast("bigint")


def int_mean(c: ColumnOrName) -> Column:
    """Aggregate: sum of non-NULL values divided by their count, truncated; NULL if none."""
    return int_div(F.sum(col(c)), F.count(col(c)))


def years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end`` (birthdays ignored)."""
    return (F.year(col(end)) - F.year(col(start))).cast("int")


def months_between_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month boundaries crossed: 12 x year difference + month difference.

    31 January to 1 February counts 1; unlike ``months_between`` this ignores days.
    """
    s, e = col(start), col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def decode(c: ColumnOrName, mapping: Sequence[tuple[Sequence[str], str]], default: str = "n/a") -> Column:
    """Map a code, spaces trimmed and upper-cased, to a label; anything else gives ``default``."""
    key = F.upper(trim_spaces(c))
    out = None
    for codes, label in mapping:
        cond = key.isin(list(codes))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def parse_yyyymmdd(c: ColumnOrName) -> Column:
    """Integer ``yyyymmdd`` to DATE.

    NULL when the value is NULL, 0, not exactly eight characters in decimal,
    or no real calendar day (20200231 gives NULL rather than an error).
    """
    text = col(c).cast("string")
    return F.when(
        (col(c) != 0) & (F.length(text) == 8),
        F.try_to_date(text, "yyyyMMdd"),
    )


def percent_text(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` rounded half away from zero to two places, as text with '%'.

    Computed in exact whole-number arithmetic on hundredths of a percent, then
    written without trailing zeros or point: 1 of 2 is '50%', 1 of 3 '33.33%',
    1 of 8 '12.5%'.  NULL when ``whole`` is 0 or NULL.
    """
    num = col(part).cast("decimal(38,0)") * F.lit(10000)
    den = col(whole).cast("decimal(38,0)")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    hundredths = sign * int_div(F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    whole_part = F.abs(hundredths) - F.abs(hundredths) % 100
    units = (whole_part / 100).cast("bigint").cast("string")
    frac = (F.abs(hundredths) % 100).cast("int")
    frac_text = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 10 == 0, F.concat(F.lit("."), (frac / 10).cast("int").cast("string")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 2, "0")))
    )
    minus = F.when(hundredths < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(hundredths.isNotNull(), F.concat(minus, units, frac_text, F.lit("%")))


def round_half_away(c: ColumnOrName, places: int) -> Column:
    """Round a DOUBLE half away from zero at ``places`` decimals."""
    return F.round(col(c), places)


def date_from_instant_utc(c: ColumnOrName) -> Column:
    """UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / micros_per_day).cast("int"))
