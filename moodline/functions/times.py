"""Timestamp parsing, bucketing and formatting, always in UTC.

Spark's built-in `date_format`, `date_trunc` and `to_date` use the session time zone. These functions use
epoch time instead, so results do not depend on the session configuration.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

# Accepted timestamp format: a full date and time, with optional fractional seconds and UTC offset.
TIMESTAMP_REGEX = (
    r"^\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)
# The equivalent datetime pattern, for readers that take a format option.
TIMESTAMP_FORMAT = "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSSSSS][XXX]"

# The Unix epoch was a Thursday, so weeks starting on Monday are offset by four days.
_FIRST_MONDAY = 4 * DAY


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    A plain cast would accept partial values such as "2024" and default to the session time zone.
    """
    text = as_column(text)
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_REGEX), text_with_zone.try_cast("timestamp"))


def parse_day(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"^\d\d\d\d-\d\d-\d\d\z"), text.try_cast("date"))


def as_utc(timestamp: datetime | str) -> datetime:
    """Convert a job argument to a timezone-aware UTC datetime. Naive values are treated as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def instant(timestamp: datetime | str) -> Column:
    """Convert a job argument to a timestamp literal."""
    return F.lit(as_utc(timestamp))


def period_number(time: ColumnOrName, seconds: Column | int) -> Column:
    """Return the number of whole periods of `seconds` between the epoch and a timestamp."""
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(time: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of `seconds`."""
    return F.timestamp_seconds(period_number(time, seconds) * seconds)


def week_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its week, Monday 00:00 UTC."""
    return shift(period_start(shift(time, -_FIRST_MONDAY), WEEK), _FIRST_MONDAY)


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_hour(time: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_number(time, HOUR), F.lit(24)).cast("int")


def shift(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add whole seconds of elapsed time to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_day(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd`, as used in date partition directories."""
    return utc_day(time).cast("string")


def format_bound(time: ColumnOrName) -> Column:
    """Format a window bound for storage as `yyyy-MM-dd HH:mm:ss`, with fractional seconds if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")


def format_created(time: ColumnOrName) -> Column:
    """Return a post's creation time in its wire format, `yyyy-MM-ddTHH:mm:ss.SSSSSS` with no time zone."""
    fraction = F.lpad(
        F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
    return F.concat(_format_iso_seconds(time), F.lit("."), fraction)


def format_processed(time: ColumnOrName) -> Column:
    """Return a post's scoring time in its wire format, `yyyy-MM-ddTHH:mm:ssZ`."""
    return F.concat(_format_iso_seconds(time), F.lit("Z"))


def _format_iso_seconds(time: ColumnOrName) -> Column:
    return F.replace(
        format_bound(F.timestamp_seconds(F.unix_seconds(time))), F.lit(" "), F.lit("T")
    )
