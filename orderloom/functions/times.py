"""Date and time expressions for ``timestamp_ntz``, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    find_in_set,
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    substring,
    to_date,
    trunc,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

# Month abbreviations used in customer timestamps, such as 05/Mar/2024:14:07:09.
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_CUSTOMER_TIME_PATTERN = r"\A\d\d/[A-Z][a-z]{2}/(?!0000)\d{4}:\d\d:\d\d:[0-5]\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_customer_time(text: Column) -> Column:
    """Read ``05/Mar/2024:14:07:09``. Other forms and impossible times give null."""

    def extract_int(start: int, width: int = 2) -> Column:
        return substring(text, start, width).try_cast("int")

    month = find_in_set(substring(text, 4, 3), lit(",".join(_MONTHS)))
    timestamp = try_make_timestamp_ntz(
        extract_int(8, 4),
        month,
        extract_int(1),
        extract_int(13),
        extract_int(16),
        extract_int(19),
    )
    return when(text.rlike(_CUSTOMER_TIME_PATTERN), timestamp)


def format_customer_time(moment: Column) -> Column:
    """Write ``05/Mar/2024:14:07:09``, dropping fractions of a second."""
    time_part = format_string(
        ":%02d:%02d:%02d", hour(moment), minute(moment), second(moment)
    )
    return concat(date_format(to_date(moment), "dd/MMM/yyyy"), time_part)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(moment: Column) -> Column:
    """Return the number of seconds since the Unix epoch, rounded down."""
    return floor(seconds_between(expr(_EPOCH), moment)).cast("bigint")


def time_slot(moment: Column, length: timedelta) -> Column:
    """Return the index of the tumbling window of size ``length`` that contains the timestamp."""
    return floor(epoch_seconds(moment) / int(length.total_seconds()))


def day_start_literal(day: date) -> Column:
    """Return the start of a day as a literal that supports predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    return to_date(moment).cast("timestamp_ntz") + make_dt_interval(hours=hour(moment))


def week_start(moment: Column | str) -> Column:
    """Return the Monday of the week as a date."""
    return trunc(to_date(moment), "week")


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(moment), "month")
