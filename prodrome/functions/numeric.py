"""Overflow-safe arithmetic on doubles."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaling by a power of two is exact, and leaves headroom to sum even the largest doubles without overflow.
_OVERFLOW_SCALE = 2.0**64
_FACTOR_OVERFLOW_SCALE = 2.0**544
# Values in this range have an exact fixed-point form: a five-digit integer in base 2^28, times 2^-84.
_EXACT_RANGE = (2.0**-31, 2.0**55)
_DIGIT_BASE = 2.0**28
_DIGIT_UNITS = [_DIGIT_BASE**exponent for exponent in range(-3, 2)]
# Veltkamp's constant, which splits a double into high and low parts with short significands.
_SPLITTER = 2.0**27 + 1


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN returns false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Replace null, infinite and NaN values with 0."""
    return F.when(is_finite(value), value).otherwise(0.0)


def clamp_to_finite(value: Column) -> Column:
    """Clamp a value to the range of finite doubles."""
    return F.least(
        F.greatest(value, F.lit(-sys.float_info.max)), F.lit(sys.float_info.max)
    )


def mean(value: Column, weight: Column | int = 1) -> Column:
    """Aggregate function: return an order-independent, overflow-safe mean. ``weight`` is a frequency weight.

    Magnitudes from about 5e-10 to 3e16 are summed exactly as fixed-point integer digits. Other values, such as
    sentinels, are split into high and low doubles, whose sums are exact as long as the magnitudes are similar.
    """
    is_in_range = F.abs(value).between(*_EXACT_RANGE)
    in_range = F.when(is_in_range, value).otherwise(0.0)
    extreme = F.when(is_in_range, 0.0).otherwise(value / _OVERFLOW_SCALE)
    total = F.lit(0.0)
    for unit in _DIGIT_UNITS:
        digit = (
            F.rint(in_range * (1 / unit))
            - F.rint(in_range * (1 / unit / _DIGIT_BASE)) * _DIGIT_BASE
        )
        total += F.sum(digit.cast("bigint") * weight) * unit
    high = extreme * _SPLITTER - (extreme * _SPLITTER - extreme)
    count = F.sum(F.when(value.isNotNull(), weight))
    return (
        total / count
        + (F.sum(high * weight) + F.sum((extreme - high) * weight))
        / count
        * _OVERFLOW_SCALE
    )


def scaled_product(left: Column, right: Column) -> Column:
    """Multiply two values, scaling them down so that a sum of such products cannot overflow."""
    return (left / _FACTOR_OVERFLOW_SCALE) * (right / _FACTOR_OVERFLOW_SCALE)


def finite_sum(raw_sum: Column, scaled_sum: Column) -> Column:
    """Return a sum of products. On overflow, rescale the matching ``scaled_product`` sum and apply ``clamp_to_finite``."""
    return F.when(is_finite(raw_sum), raw_sum).otherwise(
        clamp_to_finite(scaled_sum * _FACTOR_OVERFLOW_SCALE * _FACTOR_OVERFLOW_SCALE)
    )


def sum_of_products(left: Column, right: Column) -> Column:
    """Aggregate function: return a sum of products that is never NaN or infinite, or 0 for empty input."""
    return finite_sum(
        F.coalesce(F.sum(left * right), F.lit(0.0)), F.sum(scaled_product(left, right))
    )


def sigmoid(margin: Column | str) -> Column:
    """Apply the logistic function. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(F.negative(margin)))
