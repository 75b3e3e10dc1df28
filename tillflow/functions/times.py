"""Parse, bucket and format timestamps. The session time zone must be UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    date_format,
    dayofweek,
    lit,
    pmod,
    regexp_replace,
    reverse,
    split,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from tillflow.functions.text import (
    ColumnOrName,
    as_column,
    parse_integer,
    matches_trimmed,
    or_empty,
    trimmed,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_YEAR = r"(?!0000)\d{4}"
_ISO_TIME = (
    _YEAR + r"-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?(?:Z|[+-]\d\d:\d\d)?"
)

# Vietnamese day labels: Sunday has a name, and Monday to Saturday are numbered 2 to 7.
_SUNDAY_LABEL = "Chủ Nhật"
_NUMBERED_DAY_PREFIX = "Thứ "


def to_micros(time: datetime) -> int:
    """Convert to epoch microseconds, which unlike datetime can represent years after 9999."""
    return (time - EPOCH) // timedelta(microseconds=1)


def timestamp_from_micros(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(micros).cast("bigint"))


def join_time_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName, time: ColumnOrName
) -> Column:
    """Concatenate the parts as `year-month-dayTtime`; null if any part is null."""
    return concat(year, lit("-"), month, lit("-"), day, lit("T"), time)


def to_year_first(day_first_date: ColumnOrName) -> Column:
    """Reformat a `d/m/y` string as `y-m-d`."""
    return array_join(reverse(split(day_first_date, "/")), "-")


def _parse_wall_clock_time(text: Column, time_pattern: str) -> Column:
    return when(
        text.rlike(rf"^{_YEAR}-\d\d?-\d\d?T{time_pattern}\z"),
        text.try_cast("timestamp"),
    )


def event_time_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName, time: ColumnOrName
) -> Column:
    """Parse a timestamp for curation; null unless a valid date and `HH:mm` with no whitespace."""
    return _parse_wall_clock_time(join_time_parts(year, month, day, time), r"\d\d:\d\d")


def lenient_time_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName, time: ColumnOrName
) -> Column:
    """Parse a timestamp for publishing, allowing seconds and whitespace around each part."""
    text = join_time_parts(trimmed(year), trimmed(month), trimmed(day), trimmed(time))
    return _parse_wall_clock_time(text, r"\d\d:\d\d(?::\d\d)?")


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    with_seconds = regexp_replace(text, r"([T ]\d\d:\d\d)(?=[Z+-])", "$1:00")
    return when(matches_trimmed(text, _ISO_TIME), with_seconds.try_cast("timestamp"))


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a date in strict `dd/MM/yyyy` format; null if invalid."""
    well_formed = as_column(text).rlike(rf"^\d\d/\d\d/{_YEAR}\z")
    return when(well_formed, to_year_first(text).try_cast("date"))


def iso_text(time: ColumnOrName, zone_suffix: str = "+00:00") -> Column:
    """Format as ISO 8601, with six fractional digits only if the microseconds are nonzero."""
    is_whole_second = unix_micros(time) % MICROS_PER_SECOND == 0
    text = when(is_whole_second, date_format(time, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
        date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )
    return concat(text, lit(zone_suffix))


def hour_from_time(time_text: ColumnOrName) -> Column:
    """Parse the first two characters as an integer, without validating the hour range."""
    return parse_integer(substring(time_text, 1, 2))


def _two_digits(number: Column) -> Column:
    """Zero-pad a single digit. Unlike `lpad`, this never truncates a longer number."""
    return regexp_replace(number.cast("string"), r"^\d\z", "0$0")


def format_date_dmy(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Format as `dd/MM/` plus the raw year, unvalidated; empty for a non-integer day or month."""
    day_text = _two_digits(parse_integer(day))
    month_text = _two_digits(parse_integer(month))
    year_text = coalesce(year, lit("None"))
    return or_empty(concat(day_text, lit("/"), month_text, lit("/"), year_text))


def format_time_hms(time_text: ColumnOrName) -> Column:
    """Append `:00` if the text contains exactly one colon; null becomes an empty string."""
    text = or_empty(time_text)
    return when(text.rlike(r"^[^:]*+:[^:]*+\z"), concat(text, lit(":00"))).otherwise(
        text
    )


def floor_time(time: ColumnOrName, seconds: int) -> Column:
    """Floor a timestamp to a multiple of `seconds` since the epoch."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def bucket_minutes(time: ColumnOrName, minutes: Column | int) -> Column:
    """Return the bucket start time. Buckets restart each hour, so 25 gives :00, :25 and :50."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, lit(HOUR)) % (minutes * MINUTE)
    )


def bucket_2h(time: ColumnOrName) -> Column:
    """Floor a timestamp to an even hour."""
    return floor_time(time, 2 * HOUR)


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(time), "month")


def weekday_num(time: ColumnOrName) -> Column:
    """Return the weekday number, from 0 (Monday) to 6 (Sunday)."""
    return weekday(time)


def weekday_name_en(time: ColumnOrName) -> Column:
    """Return the full English weekday name, such as Monday."""
    return date_format(time, "EEEE")


def weekday_label_vi(time: ColumnOrName) -> Column:
    """Return the Vietnamese weekday label, or null if the timestamp is null."""
    day = dayofweek(time)
    numbered_label = concat(lit(_NUMBERED_DAY_PREFIX), day.cast("string"))
    return when(day == 1, _SUNDAY_LABEL).otherwise(numbered_label)


def is_weekend(time: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return when(weekday_num(time) >= 5, 1).otherwise(0)
