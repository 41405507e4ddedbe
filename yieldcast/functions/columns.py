"""Column expressions shared by the crop, rainfall and observation jobs.

Every function returns a :class:`pyspark.sql.Column` built from built-in
Spark SQL functions, so the work stays inside whole-stage code generation
and is evaluated row by row on the executors without any Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Anything else ('NA', '', '1,234.5') is null.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A decimal integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# One trailing fraction, as in '1990.0', removed before an integer cast.
TRAILING_FRACTION = r"\.[0-9]+\z"

# The monsoon (kharif) months, summed into kharif_rainfall.
KHARIF_MONTHS = ("jun", "jul", "aug", "sep")

# 2^32: the first 8 hex digits of an MD5 digest read as an integer, divided by
# this, give a number uniform on [0, 1).
HASH_SPAN = 4294967296.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Removes leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(_col(c))


def normalize_key(c: str | Column) -> Column:
    """The state join key: spaces trimmed from both ends, then lower-cased."""
    return F.lower(strip_spaces(c))


def lenient_double(c: str | Column) -> Column:
    """Text to double; text that is not a plain decimal number becomes null.

    A plain cast would throw under ANSI mode, and ``try_cast`` alone accepts
    spellings such as '1.5d'; the pattern check keeps the rule explicit.
    """
    text = strip_spaces(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def lenient_int(c: str | Column) -> Column:
    """Text to int after trimming spaces and dropping one trailing '.digits'.

    '1990.0' and ' 1990' give 1990; 'NA', '196x' and out-of-range values give null.
    """
    text = F.regexp_replace(strip_spaces(c), TRAILING_FRACTION, "")
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def seasonal_total(months: Iterable[str | Column] = KHARIF_MONTHS) -> Column:
    """Sum of the given month columns, left to right; null if any is null."""
    cols = [_col(m) for m in months]
    total = cols[0]
    for m in cols[1:]:
        total = total + m
    return total


def keyed_uniform(salt: str, *keys: str | Column) -> Column:
    """A deterministic number on [0, 1) for each row's key.

    The first 8 hex digits of MD5('salt|k1|k2|...') over the UTF-8 text, read as
    an unsigned integer and divided by 2^32. Copies of a row get the same value
    on every run and under any partitioning, unlike ``rand()``.
    """
    text = F.concat_ws("|", F.lit(salt), *[_col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(HASH_SPAN)


def soil_moisture_level(kharif: str | Column) -> Column:
    """The part of the moisture index that rainfall explains."""
    return _col(kharif) / F.lit(1000.0)


def soil_quality_level(annual: str | Column) -> Column:
    """The part of the quality index that rainfall explains."""
    return _col(annual) / F.lit(3000.0)


def soil_moisture_index(kharif: str | Column, u: Column) -> Column:
    """round(kharif_rainfall / 1000 + 0.2 * u, 3), halves away from zero."""
    return F.round(soil_moisture_level(kharif) + u * F.lit(0.2), 3)


def soil_quality_index(annual: str | Column, u: Column) -> Column:
    """round(annual_rainfall / 3000 + 0.3 * u, 3), halves away from zero."""
    return F.round(soil_quality_level(annual) + u * F.lit(0.3), 3)


def utc_day(time: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(time)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(time: str | Column) -> Column:
    """The first instant of a timestamp's UTC hour, whatever the session's time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros((F.floor(F.unix_micros(_col(time)) / hour) * hour).cast("bigint"))
