"""Aggregate expressions. All support map-side partial aggregation, so key skew adds no cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    concat,
    covar_pop,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)

from wardlens.functions import ColumnOrName, column

_MICROS_PER_UNIT = 1e6
_ATTOS_PER_MICRO = 10**12
_MAX_SCALABLE_VALUE = 1e9


def exact_mean(value: ColumnOrName, frequency: ColumnOrName | None = None) -> Column:
    """Compute an order-independent mean of decimal values, e.g. exactly 1 for 1.1 and 0.9.

    ``frequency`` is the number of occurrences of each value.
    """
    terms = mean_terms(value)
    if frequency is not None:
        terms = [term * column(frequency) for term in terms]
    return mean_from_terms(*terms)


def mean_terms(value: ColumnOrName) -> list[Column]:
    """Split a value into exact-mean terms: count, micros (1e-6), attos (1e-18) and remainder.

    Doubles sum these scaled integers exactly for totals up to nine billion, and much faster than
    decimals. Attos are nonzero only for values with more than six decimal places. Only very large
    or small values have a remainder, which uses floating point to avoid overflow or underflow.
    """
    value = column(value)
    is_scalable = F.abs(value) < _MAX_SCALABLE_VALUE
    micros = when(is_scalable, rint(value * _MICROS_PER_UNIT)).otherwise(0.0)
    needs_attos = is_scalable & (value != micros / _MICROS_PER_UNIT)
    decimal_value = value.try_cast("decimal(28, 18)")
    residual_micros = decimal_value * int(_MICROS_PER_UNIT) - micros.cast(
        "decimal(16, 0)"
    )
    attos = when(
        needs_attos, rint(residual_micros.cast("double") * _ATTOS_PER_MICRO)
    ).otherwise(0.0)
    quantized = when(needs_attos, decimal_value.cast("double")).otherwise(
        micros / _MICROS_PER_UNIT
    )
    return [value.isNotNull().cast("long"), micros, attos, value - quantized]


def mean_from_terms(
    count: ColumnOrName,
    micros: ColumnOrName,
    attos: ColumnOrName,
    remainder: ColumnOrName,
) -> Column:
    """Compute the mean from :func:`mean_terms` rows or their partial sums, rounding only once."""
    total_count = F.sum(count)
    total_micros = F.sum(micros)
    total_attos = F.sum(attos)
    decimal_type = "decimal(24, 0)"
    total = total_micros.try_cast(
        decimal_type
    ) * _ATTOS_PER_MICRO + total_attos.try_cast(decimal_type)
    decimal_mean = concat(
        try_divide(total, total_count).cast("string"), lit("e-18")
    ).cast("double")
    double_mean = try_divide(total_micros, total_count * _MICROS_PER_UNIT)
    quantized_mean = coalesce(when(total_attos != 0, decimal_mean), double_mean)
    return quantized_mean + try_divide(F.sum(remainder), total_count)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the weighted mean over rows with a non-null value and a positive weight."""
    value, weight = column(value), column(weight)
    valid_weight = when(value.isNotNull() & (weight > 0), weight)
    return try_divide(F.sum(value * valid_weight), F.sum(valid_weight))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum, or zero if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def group_any(flag: ColumnOrName) -> Column:
    """Return whether any flag in the group is true; false if all are null."""
    return coalesce(bool_or(flag), lit(False))


def true_fraction(flag: ColumnOrName) -> Column:
    """Return the fraction of non-null flags that are true."""
    return avg(column(flag).cast("int"))


def indicator(value: ColumnOrName, category: str) -> Column:
    """Return 1 if the value equals ``category`` and 0 otherwise, including for null."""
    return column(value).eqNullSafe(category).cast("int")


def category_fraction(value: ColumnOrName, category: str) -> Column:
    """Return the fraction of rows in ``category``, counting nulls in the denominator."""
    return avg(indicator(value, category))


def varies(value: ColumnOrName) -> Column:
    """Check for at least two distinct values, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def pearson_correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation of two non-null columns; null if either is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(varies(x) & varies(y), try_divide(covar_pop(x, y), stddev_product))
