"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Components of an ISO 8601 timestamp in extended format. Basic format omits the - and : separators.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?"
_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"

# Replacements applied in order to normalize either format to YYYY-MM-DDThh:mm:ss[.f] plus offset.
_ISO_NORMALISATION_RULES = (
    ("^(.{4})-?(..)-?(..)", "$1-$2-$3"),
    ("^(.{10})$", "$1T0000"),
    ("^(.{13}):?(..)(?::?([0-9]{2}))?", "$1:$2:0$3"),
    ("^(.{17})0([0-9]{2})", "$1$2"),
    (",", "."),
    ("^(.{11}[0-9:.]*)$", "$1Z"),
)

_SECONDS_PER_DAY = 86_400
# Spark stores timestamps as 64-bit microseconds. Leave one day of headroom for time zone shifts.
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000 - 1000 * _SECONDS_PER_DAY


def local_date(timestamp: Column | str, tz: str) -> Column:
    """Return the calendar date of a timestamp in time zone ``tz``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, tz))
    return F.date_from_unix_date(F.floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


def local_clock(timestamp: Column | str, tz: str) -> Column:
    """Format a timestamp as 24-hour ``HH:mm`` in time zone ``tz``."""
    seconds = F.pmod(
        F.unix_seconds(F.from_utc_timestamp(timestamp, tz)), _SECONDS_PER_DAY
    )
    return F.format_string(
        "%02d:%02d", F.floor(seconds / 3600), F.floor(seconds % 3600 / 60)
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null if 0 (unknown) or outside Spark's range."""
    in_range = millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    return F.when((millis != 0) & in_range, F.timestamp_millis(millis))


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date; null for invalid dates and other formats."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def parse_timestamp(text: Column, *, allow_date: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset; null if invalid.

    With ``allow_date``, a date-only value is parsed as midnight. The input is validated and
    normalized first because Spark's cast is too lenient (it accepts ``2026`` or a time alone) but
    requires seconds before an offset.
    """
    time_pattern = f"({_TIME}{_OFFSET}?){'?' if allow_date else ''}"
    basic_pattern = (_DATE + time_pattern).replace("}-", "}").replace(":[", "[")
    is_iso = text.rlike(rf"^({_DATE}{time_pattern}|{basic_pattern})\z")
    for pattern, replacement in _ISO_NORMALISATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.when(is_iso, text.try_cast("timestamp_ltz"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit returned by :func:`micros_between`."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds, unaffected by daylight saving in the session time zone."""
    return F.try_subtract(F.unix_micros(end), F.unix_micros(start))
