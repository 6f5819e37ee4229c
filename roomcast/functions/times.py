"""UTC helpers for hours, dates and ISO-8601 strings.

Spark's calendar functions depend on the session time zone. These helpers use epoch seconds instead,
so a job produces the same result in any session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TIMEZONE = "America/La_Paz"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Spark stores timestamps as 64-bit microseconds. Leave a one-day margin for time zone conversion.
_MAX_EPOCH_SECONDS = 2**63 // 10**6 - 86400

_ISO_LOCAL_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ISO_OFFSET_PATTERN = r"Z|[+-]\d\d(:?\d\d)?"


def to_epoch_hour(ts: Column | str) -> Column:
    """Convert a timestamp to whole hours since the epoch, for arithmetic on an hourly grid."""
    return F.floor(F.unix_seconds(ts) / 3600)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour; the inverse of ``to_epoch_hour``."""
    return F.timestamp_seconds(epoch_hour.cast("bigint") * 3600)


def hour_bucket(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_epoch_hour(to_epoch_hour(ts))


def event_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return F.pmod(to_epoch_hour(ts), 24).cast("int")


def calendar_features(ts: Column | str) -> dict[str, Column]:
    """Return ``hour_of_day`` and ``day_of_week`` (Sunday 1 to Saturday 7), both in UTC."""
    return {"hour_of_day": hour_of_day(ts), "day_of_week": F.dayofweek(event_date(ts))}


def shift_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add ``hours`` to a timestamp; negative values shift it earlier."""
    return F.timestamp_micros(F.unix_micros(ts) + hours * 3_600_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside Spark's range of +/-292,000 years."""
    is_in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(is_in_range, F.timestamp_seconds(seconds))


def from_iso(text: Column) -> Column:
    """Parse an ISO-8601 datetime, assuming UTC if it has no offset; return null for other text."""
    no_seconds_pattern = rf"\A(\d{{4}}-\d\d-\d\dT\d\d:\d\d)({_ISO_OFFSET_PATTERN})Z?\z"
    utc_text = F.concat(text, F.lit("Z"))
    return (
        F.when(text.rlike(rf"\A{_ISO_LOCAL_PATTERN}({_ISO_OFFSET_PATTERN})\z"), text)
        .when(text.rlike(rf"\A{_ISO_LOCAL_PATTERN}\z"), utc_text)
        .when(
            utc_text.rlike(no_seconds_pattern),
            F.regexp_replace(utc_text, no_seconds_pattern, "$1:00$2"),
        )
        .try_cast("timestamp")
    )


def to_iso(ts: Column | str) -> Column:
    """Format a timestamp in UTC with millisecond precision, e.g. ``2025-03-12T04:05:06.070Z``."""
    millis_of_day = F.pmod(F.unix_millis(ts), 86_400_000)
    text = F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        event_date(ts).cast("string"),
        F.floor(millis_of_day / 3_600_000),
        F.floor(millis_of_day / 60_000) % 60,
        F.floor(millis_of_day / 1000) % 60,
        millis_of_day % 1000,
    )
    return F.when(F.isnotnull(ts), text)


def format_local_time(ts: Column | str, zone: str = LOCAL_TIMEZONE) -> Column:
    """Format a timestamp as 24-hour ``HH:mm`` local time in ``zone``."""
    return F.substring(to_iso(F.from_utc_timestamp(ts, zone)), 12, 5)


def from_micros(micros: int | None) -> datetime | None:
    """Convert collected ``unix_micros`` to a UTC datetime, since collected timestamps are naive."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)
