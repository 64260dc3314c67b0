"""Column expressions shared by the jobs: number parsing, UTC time buckets, text rendering."""

from threadscope.functions.columns import (
    NUMBER_PADDING,
    hour_start_utc,
    is_integer_text,
    iso_weekday,
    parse_int64,
    require,
    require_int64,
    trimmed,
    utc_date,
    utc_day_of_month,
    utc_hour,
    week_start,
)

__all__ = [
    "NUMBER_PADDING",
    "hour_start_utc",
    "is_integer_text",
    "iso_weekday",
    "parse_int64",
    "require",
    "require_int64",
    "trimmed",
    "utc_date",
    "utc_day_of_month",
    "utc_hour",
    "week_start",
]
