"""Timestamp parsing and UTC date parts, all independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from itemgauge.choices import require_choice
from itemgauge.functions.numbers import floor_div

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_MICROS_PER_UNIT = {"s": 1_000_000, "ms": 1_000, "us": 1}
EPOCH_UNITS = (*_MICROS_PER_UNIT, "ns")

# The start of year 1 and of year 10000, in microseconds since the Unix epoch.
_FIRST_MICRO = -62_135_596_800_000_000
_END_MICRO = 253_402_300_800_000_000

_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = (
    rf"\A((?!0000)\d{{4}}-\d\d-\d\d[ T]{_CLOCK}:[0-5]\d(?:\.\d+)?)(?:Z|[+-]{_CLOCK})?\z"
)


def from_epoch(value: Column, unit: str = "ms") -> Column:
    """Convert epoch time to a timestamp, floored to microseconds; null outside years 1 to 9999."""
    require_choice("epoch unit", unit, EPOCH_UNITS)
    if unit == "ns":
        return F.timestamp_micros(floor_div(value.try_cast("long"), 1000))
    scale = _MICROS_PER_UNIT[unit]
    in_range = (value >= _FIRST_MICRO // scale) & (value < _END_MICRO // scale)
    return F.when(
        in_range, F.timestamp_micros(F.floor(value * F.lit(scale).cast("long")))
    )


def parse_timestamp(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO 8601 string as a timestamp, or return null if it is invalid.

    Date and time are separated by a space or ``T``. Fractional seconds and the offset are optional,
    and UTC is assumed without an offset. ``extra_formats`` are fallback Spark datetime patterns,
    interpreted as UTC.
    """
    naive_as_utc = F.concat(F.regexp_extract(text, _ISO_TIME, 1), F.lit("Z")).try_cast(
        "timestamp"
    )
    timestamp = from_epoch(
        F.unix_micros(naive_as_utc) - _offset_minutes(text) * 60_000_000, "us"
    )
    fallbacks = [
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
        for pattern in extra_formats
    ]
    return F.coalesce(timestamp, *fallbacks)


def _offset_minutes(text: Column) -> Column:
    sign = F.substring(text, -6, 1)
    hours, minutes = (
        F.substring(text, start, 2).try_cast("long") for start in (-5, -2)
    )
    total_minutes = hours * 60 + minutes
    return (
        F.when(sign == "+", total_minutes)
        .when(sign == "-", -total_minutes)
        .otherwise(0)
    )


def hour_of_day(timestamp: Column) -> Column:
    """Return the UTC hour, 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(86_400)) / 3600).cast("int")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def day_number(timestamp: Column) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1


def day_name(day_of_week: Column) -> Column:
    """Return the full English day name for a ``day_number`` value."""
    return F.get(F.lit(list(DAY_NAMES)), day_of_week - 1)
