"""Timestamp parsing and formatting.

Arithmetic uses epoch seconds, and strings are parsed and formatted with an explicit UTC offset, so
results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.domain import DAY, HOUR, MINUTE, UTC_OFFSET

# Epochs outside this range come from unset clocks or are in milliseconds.
MIN_EPOCH = 1
MAX_EPOCH = 4_000_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_WALL_CLOCK_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_LOCAL_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d+)?\z"
_ZONED_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def valid_epoch_or_null(unix: Column) -> Column:
    """Return the epoch if it is within the valid range, otherwise null."""
    return F.when(unix.between(MIN_EPOCH, MAX_EPOCH), unix)


def period_start(unix: Column, period_seconds: int) -> Column:
    """Round an epoch down to the start of its fixed-length period."""
    return unix - F.pmod(unix, F.lit(period_seconds))


def local_day(unix: Column, utc_offset: int = UTC_OFFSET) -> Column:
    """Return the local date of an epoch as days since 1970-01-01."""
    return F.floor((unix + utc_offset) / DAY)


def local_date(unix: Column, utc_offset: int = UTC_OFFSET) -> Column:
    """Return the local date of an epoch."""
    return F.date_from_unix_date(local_day(unix, utc_offset).cast("int"))


def local_hour(unix: Column, utc_offset: int = UTC_OFFSET) -> Column:
    """Return the local time of day in fractional hours."""
    return F.pmod(unix + utc_offset, F.lit(DAY)) / HOUR


def is_weekend(unix: Column, utc_offset: int = UTC_OFFSET) -> Column:
    """Return whether an epoch falls on a Saturday or Sunday in local time."""
    return F.weekday(local_date(unix, utc_offset)) >= 5


def wall_clock_time(text: Column, utc_offset: int = UTC_OFFSET) -> Column:
    """Strictly parse a local `yyyy-MM-dd HH:mm:ss` string to epoch seconds, or null if invalid."""
    return F.when(
        text.rlike(_WALL_CLOCK_PATTERN),
        _parse_epoch(text, F.lit(_format_utc_offset(utc_offset))),
    )


def resolve_event_time(
    unix: Column, text: Column, utc_offset: int = UTC_OFFSET
) -> Column:
    """Return the event's epoch if valid, falling back to its parsed local timestamp, then null."""
    return F.coalesce(
        valid_epoch_or_null(unix),
        valid_epoch_or_null(wall_clock_time(text, utc_offset)),
    )


def result_text_time(text: Column, utc_offset: int = UTC_OFFSET) -> Column:
    """Parse a result's ISO 8601 or local timestamp to epoch seconds, or null if invalid."""
    is_zoned = text.rlike(_ZONED_TIMESTAMP_PATTERN)
    is_local = text.rlike(_LOCAL_TIMESTAMP_PATTERN)
    return _parse_epoch(
        text, F.when(is_zoned, "").when(is_local, _format_utc_offset(utc_offset))
    )


def result_wall_clock(text: Column) -> Column:
    """Extract the date and time from a result's timestamp, dropping the offset; null if invalid."""
    wall_clock = F.concat_ws(" ", text.substr(1, 10), text.substr(12, 8))
    return F.when(result_text_time(text).isNotNull(), wall_clock)


def format_wall_clock(unix: Column, utc_offset: int = UTC_OFFSET) -> Column:
    """Format an epoch as a local camera timestamp, e.g. `2025-03-04 09:05:07`."""
    origin = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", unix + utc_offset, origin).cast("string")


def iso_text(unix: Column, utc_offset: int = UTC_OFFSET) -> Column:
    """Format an epoch as an ISO 8601 result timestamp, e.g. `2025-03-04T09:05:07.000+07:00`."""
    local_timestamp = F.replace(
        format_wall_clock(unix, utc_offset), F.lit(" "), F.lit("T")
    )
    return F.concat(local_timestamp, F.lit(f".000{_format_utc_offset(utc_offset)}"))


def _parse_epoch(text: Column, zone_suffix: Column) -> Column:
    return F.unix_seconds(F.concat(text, zone_suffix).try_cast("timestamp_ltz"))


def _format_utc_offset(utc_offset: int) -> str:
    hours, minutes = divmod(abs(utc_offset) // MINUTE, 60)
    return f"{'-' if utc_offset < 0 else '+'}{hours:02d}:{minutes:02d}"
