"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    last_day,
    regexp_replace,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from wardlens.functions import ColumnOrName

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000

_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``MM/DD/YYYY`` or ``YYYY-MM-DD`` string as a date, returning null if invalid."""
    trimmed = trim(text)
    iso = when(
        trimmed.rlike(_US_DATE_PATTERN),
        regexp_replace(trimmed, _US_DATE_PATTERN, "$3-$1-$2"),
    )
    return iso.when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed).try_cast("date")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def quarter_end(date: ColumnOrName) -> Column:
    """Return the last day of a date's calendar quarter."""
    return last_day(add_months(trunc(date, "quarter"), 2))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR
