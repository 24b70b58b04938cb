"""Decimal arithmetic on double columns.

Meters send low-precision decimal values, and a load exactly at a limit or on half a cent must give
the same result regardless of partitioning. These functions take doubles, compute on their shortest
decimal representation and return the nearest double, so 0.1 plus 0.2 gives 0.3. Values that
overflow the decimal type fall back to floating point instead of failing.
"""

from decimal import Decimal
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    rint,
    signum,
    try_divide,
    when,
)

_DECIMAL_TYPE = "decimal(34,18)"
_FACTOR_DECIMAL_TYPE = "decimal(24,12)"
_FIXED_POINT_SCALE = 10_000
# At or above this magnitude, a double has at most four decimal places of precision.
_FIXED_POINT_LIMIT = 1e11


def exact_sum(value: Column, weight: Column | None = None) -> Column:
    """Aggregate function: sum ``value``, optionally weighted by an integer ``weight``.

    Nearly all measurements have at most four decimal places. These are summed in fixed point, which
    is exact and several times faster than decimals. Only higher-precision values use decimals.
    """
    scaled = rint(value * _FIXED_POINT_SCALE)
    is_fixed_point = (scaled / _FIXED_POINT_SCALE == value) | (
        F.abs(value) >= _FIXED_POINT_LIMIT
    )
    decimal_value = value.try_cast("decimal(29,18)")
    if weight is not None:
        scaled = scaled * weight
        decimal_value = decimal_value * weight.try_cast("decimal(12,0)")
    fixed_point_sum = F.sum(when(is_fixed_point, scaled)) / _FIXED_POINT_SCALE
    decimal_sum = F.sum(when(~is_fixed_point, decimal_value))
    total = when(
        decimal_sum.isNotNull(), fixed_point_sum.try_cast(_DECIMAL_TYPE) + decimal_sum
    )
    return coalesce(total.cast("double"), fixed_point_sum, decimal_sum.cast("double"))


def exact_mean(
    value: Column, weight: Column | None = None, places: int | None = None
) -> Column:
    """Aggregate function: average the non-null values, optionally weighted by ``weight``.

    Return null if there are no such values or their total weight is zero.
    """
    count = F.count(value) if weight is None else F.sum(when(value.isNotNull(), weight))
    return exact_ratio(exact_sum(value, weight), count, places)


def exact_ratio(total: Column, count: Column, places: int | None = None) -> Column:
    """Divide ``total`` by an integer ``count``, optionally rounding to ``places`` (HALF_UP)."""
    quotient = try_divide(total.try_cast(_DECIMAL_TYPE), count)
    if places is not None:
        quotient = F.round(quotient, places)
    return coalesce(quotient.cast("double"), try_divide(total, count))


def exact_product(*factors: Column) -> Column:
    """Multiply the factors to twelve decimal places."""
    decimals = [factor.try_cast(_FACTOR_DECIMAL_TYPE) for factor in factors]
    product = reduce(
        lambda left, right: (left * right).try_cast(_FACTOR_DECIMAL_TYPE), decimals
    )
    return coalesce(product.cast("double"), reduce(mul, factors))


def exact_abs_diff(left: Column, right: Column) -> Column:
    """Return the absolute difference between two values."""
    difference = (left.try_cast(_DECIMAL_TYPE) - right.try_cast(_DECIMAL_TYPE)).cast(
        "double"
    )
    return F.abs(coalesce(difference, left - right))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def compare_percent(part: Column, total: Column, threshold: float) -> Column:
    """Return -1, 0 or 1 if ``percent(part, total)`` is below, equal to or above ``threshold``.

    Return null if the percentage is null.
    """
    excess = part.try_cast(_DECIMAL_TYPE) * 100 - total.try_cast(
        _DECIMAL_TYPE
    ) * Decimal(str(threshold))
    sign = signum(
        coalesce(excess.cast("double"), part * 100.0 - total * float(threshold))
    )
    return when(total != 0, sign * signum(total))


def format_two_decimals(value: Column) -> Column:
    """Format a number with exactly two decimal places, rounding half away from zero."""
    formatted = value.try_cast("decimal(38,2)").cast("string")
    return coalesce(formatted, when(value.isNotNull(), format_string("%.2f", value)))
