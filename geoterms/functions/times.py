"""Timestamp parsing and UTC calendar bucketing, independent of the session time zone.

The parsers take strings and return null for invalid input, including timestamps outside the years 1 to 9999.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# The feed's English date format, e.g. "Tue Dec 31 23:30:00 -0700 2013". Spark cannot parse weekdays, so the parse
# format starts at the month. The offset is moved to the end.
ENGLISH_DATE_PATTERN = r"^(?i:mon|tue|wed|thu|fri|sat|sun) ([A-Za-z]{3} \d{1,2} \d\d:\d\d:\d\d) \S+ (\d{4})\z"
ENGLISH_DATE_FORMAT = "MMM d HH:mm:ss yyyy Z"
# Time zone abbreviations accepted in place of an offset. Each maps to a fixed offset, regardless of daylight saving.
ZONE_OFFSETS = {
    "GMT": "+0000",
    "UTC": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_ISO_DATE = r"^\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d"
_ISO_SECONDS = r"(:\d\d(\.\d+)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_ISO_COMPACT = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"


def _is_integer_between(raw: Column, low: int, high: int) -> Column:
    return raw.rlike(_INTEGER_PATTERN) & raw.try_cast("long").between(low, high)


def _null_if_out_of_range(timestamp: Column) -> Column:
    # Filtering a one-element array parses once, whereas ``when`` would parse for both the condition and the value.
    return F.get(
        F.filter(
            F.array(timestamp),
            lambda x: F.unix_seconds(x).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        ),
        0,
    )


def from_epoch_millis(raw: Column, *, whole_seconds: bool = False) -> Column:
    """Parse integer epoch milliseconds. If ``whole_seconds`` is set, truncate toward zero to second precision."""
    millis = raw.try_cast("long")
    is_valid = _is_integer_between(
        raw, MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000 + 999
    )
    return F.when(
        is_valid,
        F.timestamp_millis(millis - millis % 1000 if whole_seconds else millis),
    )


def from_epoch_seconds(raw: Column) -> Column:
    """Parse integer epoch seconds."""
    is_valid = _is_integer_between(raw, MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(is_valid, F.timestamp_seconds(raw.try_cast("long")))


def from_iso(raw: Column) -> Column:
    """Parse an ISO 8601 calendar date with optional time and offset. Defaults to UTC if there is no offset."""
    extended = F.regexp_replace(raw, _ISO_COMPACT, "$1-$2-$3T$4:$5:$6")
    suffix = (
        F.when(
            extended.rlike(_ISO_DATE + _ISO_TIME + _ISO_SECONDS + _ISO_OFFSET + r"\z"),
            "",
        )
        .when(extended.rlike(_ISO_DATE + _ISO_TIME + _ISO_SECONDS + r"\z"), "Z")
        .when(extended.rlike(_ISO_DATE + r"\z"), "T00:00:00Z")
    )
    # The cast accepts an offset only after the seconds.
    with_seconds = F.regexp_replace(extended, f"({_ISO_DATE}{_ISO_TIME})(?!:)", "$1:00")
    return _null_if_out_of_range(F.concat(with_seconds, suffix).try_cast("timestamp"))


def from_seconds_or_iso(raw: Column) -> Column:
    """Parse the feed's ``timestamp`` field, which collectors write as either epoch seconds or ISO 8601."""
    return F.coalesce(from_epoch_seconds(raw), from_iso(raw))


def from_english_date(raw: Column) -> Column:
    """Parse the feed's ``created_at`` field, with an offset (``-0700``, ``GMT+05:30``) or a known zone abbreviation."""
    zone = F.substring_index(F.substring_index(raw, " ", -2), " ", 1)
    named_offset = F.try_element_at(
        F.create_map(
            *(F.lit(part) for entry in ZONE_OFFSETS.items() for part in entry)
        ),
        zone,
    )
    numeric_offset = F.when(
        zone.rlike(r"^([+-]\d{4}|GMT[+-]\d\d:\d\d)\z"), F.translate(zone, "GMT:", "")
    )
    reformatted = F.concat(
        F.regexp_replace(raw, ENGLISH_DATE_PATTERN, "$1 $2 "),
        F.coalesce(named_offset, numeric_offset),
    )
    return F.when(
        raw.rlike(ENGLISH_DATE_PATTERN),
        _null_if_out_of_range(
            F.try_to_timestamp(reformatted, F.lit(ENGLISH_DATE_FORMAT))
        ),
    )


def within_interval(timestamp: Column, start_s: Column, end_s: Column) -> Column:
    """Check that a timestamp is in an inclusive range of epoch seconds; even a millisecond past the end is excluded."""

    def to_clamped_timestamp(seconds: Column) -> Column:
        return F.timestamp_seconds(
            F.greatest(
                F.least(seconds, F.lit(MAX_EPOCH_SECONDS + 1)),
                F.lit(MIN_EPOCH_SECONDS - 1),
            )
        )

    return timestamp.between(to_clamped_timestamp(start_s), to_clamped_timestamp(end_s))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of hours since the epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / HOUR_S)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an :func:`epoch_hour`."""
    return F.timestamp_seconds(hour * HOUR_S)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY_S).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def day_start(day: Column) -> Column:
    """Return the start timestamp of a UTC date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_S)


def day_label() -> Column:
    """Format the date column ``day`` as ``YYYY-MM-DD``, or ``unknown`` if null."""
    return F.coalesce(F.col("day").cast("string"), F.lit("unknown")).alias("day")


def local_weekday_and_hour(timestamp: Column, zone: Column) -> tuple[Column, Column]:
    """Return the local weekday (1 is Monday) and hour in an IANA time zone."""
    local_time = F.from_utc_timestamp(timestamp, zone)
    return F.weekday(utc_day(local_time)) + 1, F.pmod(
        epoch_hour(local_time), F.lit(24)
    ).cast("int")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one ``day`` row per date from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(f"the first day, {start_date}, is after the last, {end_date}")
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day")
