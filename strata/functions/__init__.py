"""Reusable column expressions: integer semantics, calendar arithmetic, decoding."""

from strata.functions.expressions import (
    date_from_instant_utc,
    decode,
    int_div,
    int_mean,
    match_key,
    months_between_boundaries,
    parse_yyyymmdd,
    percent_text,
    round_half_away,
    trim_spaces,
    years_between,
)

__all__ = [
    "date_from_instant_utc",
    "decode",
    "int_div",
    "int_mean",
    "match_key",
    "months_between_boundaries",
    "parse_yyyymmdd",
    "percent_text",
    "round_half_away",
    "trim_spaces",
    "years_between",
]
