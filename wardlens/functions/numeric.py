"""Rounding and safe division.

Published tables round half to even; dashboard metrics round half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

from wardlens.functions import ColumnOrName, column

_GUARD_DIGITS = 8


def round_half_even(value: ColumnOrName, places: int) -> Column:
    """Scale the double by a power of ten, round half to even and scale back."""
    scale = 10.0**places
    return rint(column(value) * scale) / scale


def round_half_away(value: ColumnOrName, places: int) -> Column:
    """Round a double's decimal value half away from zero.

    Floating-point error is removed first, so a mean computed as 1.0000499999999999 is still
    treated as the midpoint 1.00005.
    """
    return F.round(F.round(value, places + _GUARD_DIGITS), places)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 4
) -> Column:
    """Divide and round half to even, returning null if the denominator is zero or null."""
    return round_half_even(try_divide(numerator, denominator), places)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return try_divide(column(part) * 100.0, total)


def safe_percent(part: ColumnOrName, total: ColumnOrName, places: int) -> Column:
    """Return :func:`percent` rounded half away from zero."""
    return round_half_away(percent(part, total), places)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = column(value)
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
