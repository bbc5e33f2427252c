"""Date and time column expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_to_units(micros: Column, micros_per_unit: int) -> Column:
    """Convert microseconds to whole units, rounding toward negative infinity."""
    return call_function(
        "div", micros - pmod(micros, lit(micros_per_unit)), lit(micros_per_unit)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_to_units(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def to_utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(to_utc_date(timestamp), "month")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date in year 1 or later. Return null for any other input."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
