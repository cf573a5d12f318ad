"""Scalar column expressions: file names, text parsing, rounding, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Base name without its last extension (cut at the last '.'); the whole name if it has none."""
    name = file_name(path)
    ext = F.substring_index(name, ".", -1)
    cut = name.substr(F.lit(1), F.length(name) - F.length(ext) - 1)
    return F.when(F.instr(name, ".") > 0, cut).otherwise(name)


def file_extension(path: Column) -> Column:
    """Last extension with its dot, lower-cased; '' if the name has no '.'."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.regexp_extract(name, r"(\.[^.]*)$", 1))).otherwise(F.lit(""))


def slash_count(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def parse_int(text: Column) -> Column:
    """Integer text to an INT; anything else is missing."""
    return text.try_cast("int")


def parse_double(text: Column) -> Column:
    """Decimal text to a double; NaN and infinity count as missing."""
    value = text.try_cast("double")
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), None).otherwise(value)


def parse_local_time(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text, a UTC wall-clock time, to TIMESTAMP_NTZ."""
    return text.try_cast("timestamp_ntz")


def parse_utc_time(text: Column) -> Column:
    """Time text, optionally with an offset such as '+00:00', to its UTC wall-clock time.

    Text already in UTC ('+00:00' or 'Z') only loses its suffix; another
    offset is converted through the instant, independently of the session
    time zone; text without an offset is taken as UTC already.
    """
    utc_suffix = F.endswith(text, F.lit("+00:00"))
    zulu = F.endswith(text, F.lit("Z"))
    has_offset = text.rlike(r"[+-]\d\d(:?\d\d)?$")
    instant = text.try_cast("timestamp")
    as_utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())
    return (
        F.when(utc_suffix, text.substr(F.lit(1), F.length(text) - 6).try_cast("timestamp_ntz"))
        .when(zulu, text.substr(F.lit(1), F.length(text) - 1).try_cast("timestamp_ntz"))
        .when(has_offset, as_utc)
        .otherwise(text.try_cast("timestamp_ntz"))
    )


def round_half_even(value: Column, places: int) -> Column:
    """Scale, round half to even, unscale (the rounding of NumPy and pandas)."""
    scale = float(10 ** places)
    return F.rint(value * scale) / scale


def prefer_nonzero(first: Column, second: Column) -> Column:
    """``first`` unless it is NULL or 0, otherwise ``second`` as it is."""
    return F.when(first.isNull() | (first == 0), second).otherwise(first)


def nonzero_or(value: Column, default) -> Column:
    """``value`` unless it is NULL or 0, otherwise ``default``."""
    return F.when(value.isNull() | (value == 0), F.lit(default)).otherwise(value)


def significance_stars(p: Column) -> Column:
    """'***' below 0.001, '**' below 0.01, '*' below 0.05, else 'n.s.' (NULL included)."""
    return (F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").otherwise("n.s."))


def month_start(ts: Column) -> Column:
    """First day of the month of a wall-clock time, as a date."""
    return F.trunc(F.to_date(ts), "month")
