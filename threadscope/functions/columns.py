"""Parsing and time-bucket expressions.

Archive dumps hold epoch seconds and scores as text, sometimes padded with white space and
sometimes quoted. Every job reads them through these expressions so the rules live in one
place and stay inside whole-stage code generation (no Python UDFs).

Time buckets are computed arithmetically from epoch seconds, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around numbers held as text: space, tab, carriage return, line feed.
NUMBER_PADDING = " \t\r\n"

# An optional sign followed by decimal digits, nothing else.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The value with surrounding spaces, tabs and line breaks removed."""
    return F.trim(_col(c), F.lit(NUMBER_PADDING))


def is_integer_text(c: Column | str) -> Column:
    """True when the trimmed text is an optional sign and digits (null stays null)."""
    return trimmed(c).rlike(_INTEGER_TEXT)


def parse_int64(c: Column | str) -> Column:
    """Text to a 64-bit integer: sign and digits after trimming, else null (overflow too)."""
    t = trimmed(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def require(value: Column, ok: Column, field: str, raw: Column) -> Column:
    """`value` where `ok` holds, otherwise fail the task with a message naming `field`."""
    message = F.concat(
        F.lit(f"invalid {field}: "), F.coalesce(raw.cast("string"), F.lit("null"))
    )
    return F.when(ok, value).otherwise(F.raise_error(message))


def require_int64(c: Column | str, field: str) -> Column:
    """Parse like `parse_int64`, but fail the job naming `field` on null or bad text."""
    raw = _col(c)
    parsed = parse_int64(raw)
    return require(parsed, parsed.isNotNull(), field, raw)


def require_text(c: Column | str, field: str) -> Column:
    """The text unchanged, failing the job naming `field` when it is null."""
    raw = _col(c)
    return require(raw, raw.isNotNull(), field, raw)


def utc_day_number(epoch_seconds: Column | str) -> Column:
    """Days since 1970-01-01 UTC (floor division, so earlier instants work too)."""
    return F.floor(_col(epoch_seconds) / F.lit(_SECONDS_PER_DAY)).cast("int")


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(utc_day_number(epoch_seconds))


def utc_day_of_month(epoch_seconds: Column | str) -> Column:
    """UTC day of month, 1 to 31; days of different months share a number."""
    return F.dayofmonth(utc_date(epoch_seconds))


def utc_hour(epoch_seconds: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    seconds_of_day = F.pmod(_col(epoch_seconds), F.lit(_SECONDS_PER_DAY))
    return F.floor(seconds_of_day / F.lit(_SECONDS_PER_HOUR)).cast("int")


def utc_hour_number(epoch_seconds: Column | str) -> Column:
    """Hours since 1970-01-01 00:00 UTC."""
    return F.floor(_col(epoch_seconds) / F.lit(_SECONDS_PER_HOUR))


def hour_start_utc(epoch_seconds: Column | str) -> Column:
    """Start of the UTC calendar hour holding the instant, as a zone-less timestamp."""
    return hour_number_to_timestamp(utc_hour_number(epoch_seconds))


def hour_number_to_timestamp(hour_number: Column | str) -> Column:
    """Zone-less timestamp of an hour counted from the epoch."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", _col(hour_number), epoch)


def iso_weekday(date: Column | str) -> Column:
    """ISO weekday of a date: 1 Monday to 7 Sunday."""
    return (F.weekday(_col(date)) + F.lit(1)).cast("int")


def week_start(date: Column | str) -> Column:
    """The Monday opening the date's Monday-to-Sunday week."""
    return F.trunc(_col(date), "week")
