"""Column functions for timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc`` and ``timestampdiff`` use the session time zone and shift timestamps that
fall into a daylight-saving gap. These functions do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_add,
    expr,
    extract,
    floor,
    hour,
    lit,
    minute,
    regexp_replace,
    timestamp_add,
    to_date,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
)

from mastwatch.config import ISO_TIME_FORMAT

HOURS_PER_DAY = 24

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_HOUR_LABEL_PATTERN = r"(?s)\A([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2}).*"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_time(text: Column, time_format: str = ISO_TIME_FORMAT) -> Column:
    """Parse a timestamp strictly in ``time_format``, returning null for invalid input."""
    if time_format == ISO_TIME_FORMAT:
        return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    utc_timestamp = try_to_timestamp(concat(text, lit("Z")), lit(f"{time_format}X"))
    return timestamp_add("MICROSECOND", unix_micros(utc_timestamp), _epoch())


def parse_date(text: Column) -> Column:
    """Parse a date strictly as ``yyyy-MM-dd``, returning null for invalid input."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def hour_label_to_time(label: Column) -> Column:
    """Parse a label's ``YYYYMMDDHH`` prefix into a timestamp, returning null for invalid input."""
    iso_text = regexp_replace(label, _HOUR_LABEL_PATTERN, "$1-$2-$3 $4:00:00")
    return when(label.rlike(_HOUR_LABEL_PATTERN), parse_time(iso_text))


def is_on_the_hour(timestamp: Column | str) -> Column:
    """Check whether the timestamp is exactly on the hour, to the microsecond."""
    return (minute(timestamp) == 0) & (extract(lit("SECOND"), timestamp) == 0)


def midnight_hour_number(day: Column | str) -> Column:
    """Return the :func:`hour_number` of the first hour of ``day``."""
    return unix_date(day).cast("long") * HOURS_PER_DAY


def hour_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return midnight_hour_number(to_date(timestamp)) + hour(timestamp)


def hour_start(number: Column | str) -> Column:
    """Convert an :func:`hour_number` to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", number, _epoch())


def hour_of_day(timestamp: Column | str, day: Column) -> Column:
    """Return the hour (0 to 23) if the timestamp is exactly on an hour of ``day``, else null."""
    return when(
        (to_date(timestamp) == day) & is_on_the_hour(timestamp), hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(20, 6)")).cast("long")


def date_sequence(start_date: Column | str, num_days: int) -> Column:
    """Return an array of ``num_days`` consecutive dates beginning with ``start_date``."""
    return array(*(date_add(start_date, offset) for offset in range(num_days)))
