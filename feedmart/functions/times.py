"""UTC date and time expressions. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_add,
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    make_date,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
)

from feedmart.functions.lambdas import let

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_WEEK_OR_ORDINAL_DATE_PATTERN = r"\A(\d{4})-?(?:W(\d\d)-?([1-7])|(\d{3}))(?=[T ]|\z)"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_EXTENDED_TIMESTAMP_PATTERN = (
    rf"\A{_ISO_DATE_PATTERN}T\d\d:\d\d:\d\d(\.\d+)?{_UTC_OFFSET_PATTERN}\z"
)

# Regex replacements, applied in order, that normalize other ISO-8601 variants to the full extended format.
_TIMESTAMP_NORMALIZATION_RULES = (
    (r"\A(\d{4})-?(\d\d)-?(\d\d)\z", "$1-$2-$3T00"),
    (r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?![\d:.,])", "$1-$2-$3T$4:00"),
    (r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?![\d:.,])", "$1-$2-$3T$4:$5:00"),
    (r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d):?(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (",", "."),
    (r"(T[\d:.]+)\z", "$1Z"),
)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime | None = None) -> Column:
    """Return `dt` (default: now) as a timestamp literal that is stable across actions and task retries."""
    return timestamp_micros(lit(to_epoch_micros(dt or datetime.now(UTC))))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(time: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC."""
    seconds = unix_seconds(time)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_DAY))


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(time), "month")


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return (pmod(unix_seconds(time), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


def truncate_to_second(time: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(time))


def weekday_from_sunday(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def _to_utc_string(time: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(time), epoch).cast("string")


def file_time_token(time: Column | str) -> Column:
    """Format a timestamp as it appears in photo file names: yyyy-MM-dd_HH-mm-ss in UTC."""
    return translate(_to_utc_string(truncate_to_second(time)), " :", "_-")


def format_iso_time(time: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with a +00:00 offset, including fractional seconds only if non-zero."""
    return concat(translate(_to_utc_string(time), " ", "T"), lit("+00:00"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because a plain cast would also accept partial values such as '2025' or '10:30'.
    """

    def parse_extended(candidate: Column) -> Column:
        return regexp_extract(candidate, _EXTENDED_TIMESTAMP_PATTERN, 0).try_cast(
            "timestamp"
        )

    normalized = _normalize_to_calendar_date(text)
    for pattern, replacement in _TIMESTAMP_NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return coalesce(parse_extended(text), parse_extended(normalized))


def _normalize_to_calendar_date(text: Column) -> Column:
    """Convert a valid leading week date (2025-W09-6) or ordinal date (2025-060) to yyyy-MM-dd."""

    def replace_date_prefix(parts: Column) -> Column:
        year, week, weekday, ordinal = (
            parts[index].try_cast("int") for index in range(4)
        )
        year_start = make_date(year, lit(1), lit(1))
        week_date = date_add(
            trunc(date_add(year_start, 3), "week"), 7 * week + weekday - 8
        )
        ordinal_date = date_add(year_start, ordinal - 1)
        day = when(weekofyear(week_date) == week, week_date).when(
            F.year(ordinal_date) == year, ordinal_date
        )
        return coalesce(
            regexp_replace(text, _WEEK_OR_ORDINAL_DATE_PATTERN, day.cast("string")),
            text,
        )

    return let(
        array(
            *(
                regexp_extract(text, _WEEK_OR_ORDINAL_DATE_PATTERN, group)
                for group in range(1, 5)
            )
        ),
        replace_date_prefix,
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))
