"""Exact means, rates and strict number parsing.

Health labels are derived from rounded values, so an error in the last digit can turn HEALTHY into DEGRADED. A sum
of doubles depends on how rows are partitioned; these helpers sum decimals and round once, half away from zero.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsgauge.functions.columns import ColumnOrName, column

# Fits any 64-bit counter, with far more decimal places than any feed reports.
_FIXED_POINT = "decimal(32,12)"
# Doubles this large have no fractional digits left to round, and a decimal sum of many of them could overflow.
_FIXED_POINT_LIMIT = 1e15
# Large values are divided by this factor before summing, so that even the largest doubles do not overflow.
_OVERFLOW_SCALE = 2.0**64
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, column(value))


def exact_sum(value: ColumnOrName) -> Column:
    """Aggregate: sum to 12 decimal places, independent of row order. See ``huge_sum`` for magnitudes >= 1e15.

    Spark casts a double to a decimal via a string. Most metrics have at most six decimal places and are cast via a
    scaled integer instead, which is twice as fast.
    """
    value = column(value)
    millionths = F.rint(value * 1e6)
    use_fast_path = (millionths / 1e6 == value) & (_magnitude(value) < 1e9)
    fast_cast = (millionths.cast("long") * Decimal("0.000001")).cast(_FIXED_POINT)
    return F.sum(
        F.when(use_fast_path, fast_cast).when(
            _magnitude(value) < _FIXED_POINT_LIMIT, value.cast(_FIXED_POINT)
        )
    )


def huge_sum(value: ColumnOrName) -> Column:
    """Aggregate: sum the values ``exact_sum`` excludes (magnitude >= 1e15) as scaled doubles, for ``mean_of_sums``."""
    return F.sum(
        F.when(_magnitude(value) >= _FIXED_POINT_LIMIT, column(value) / _OVERFLOW_SCALE)
    )


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide an integer or decimal sum by a count and round half-up; return null if the denominator is 0.

    The division keeps at least 12 decimal places, enough to distinguish ties from near-ties over billions of rows.
    """
    exact = F.round(
        F.try_divide(column(numerator).try_cast("decimal(38,14)"), denominator), places
    )
    double_fallback = F.round(
        F.try_divide(column(numerator).cast("double"), denominator), places
    )
    return F.coalesce(exact.cast("double"), double_fallback)


def percent(part: ColumnOrName, whole: ColumnOrName, places: int) -> Column:
    """Return ``100 * part / whole`` rounded half-up, or null if ``whole`` is 0."""
    return safe_divide(part, column(whole) * Decimal("0.01"), places)


def percent_of_doubles(part: Column, whole: Column, places: int) -> Column:
    """Compute ``percent`` for doubles, using their decimal string representations.

    Falls back to floating-point division outside the fixed-point range, where doubles cannot be rounded exactly.
    """
    exact = F.try_divide(
        part.try_cast("decimal(24,12)") * 100, whole.try_cast("decimal(24,12)")
    )
    return F.coalesce(
        F.round(exact, places).cast("double"),
        F.round(F.try_divide(part * 100, whole), places),
    )


def mean(value: ColumnOrName, places: int) -> Column:
    """Aggregate: return the mean of the non-null values, rounded half-up."""
    return mean_of_sums(exact_sum(value), huge_sum(value), F.count(value), places)


def mean_of_sums(exact: Column, huge: Column, count: Column, places: int) -> Column:
    """Compute a mean from ``exact_sum``, ``huge_sum`` and a count, each possibly merged from partial aggregates."""
    approximate = F.try_divide(huge, count) * _OVERFLOW_SCALE + F.try_divide(
        F.zeroifnull(exact).cast("double"), count
    )
    return F.coalesce(F.round(approximate, places), safe_divide(exact, count, places))


def mean_of_ratios(value: ColumnOrName, places: int) -> Column:
    """Aggregate: like ``mean``, but for ratios such as 1/3 that 12 decimal places can only approximate."""
    return mean_of_ratio_sums(exact_sum(value), huge_sum(value), F.count(value), places)


def mean_of_ratio_sums(
    exact: Column, huge: Column, count: Column, places: int
) -> Column:
    """Like ``mean_of_sums``, but round to 11 places first so that error in the 12th cannot hide an exact tie."""
    rounded_mean = F.round(
        F.round(F.try_divide(exact.try_cast("decimal(38,14)"), count), 11), places
    ).cast("double")
    return F.coalesce(
        F.when(huge.isNull(), rounded_mean), mean_of_sums(exact, huge, count, places)
    )


def percentiles(
    value: ColumnOrName, *quantiles: float, accuracy: int = 20_000
) -> Column:
    """Aggregate: return one value from the group per quantile, with a rank error of at most n / ``accuracy``.

    All quantiles share one mergeable sketch, so large groups are partially aggregated before the shuffle.
    """
    return F.percentile_approx(value, list(quantiles), accuracy)


def total(value: ColumnOrName) -> Column:
    """Aggregate: return the sum of the non-null values, or 0 if there are none."""
    return F.zeroifnull(F.sum(value))


def parse_int(text: ColumnOrName) -> Column:
    """Parse an optional sign and digits as a 32-bit integer; return null for invalid or out-of-range input."""
    return F.when(column(text).rlike(_INTEGER_PATTERN), column(text).try_cast("int"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse an optional sign, digits and an optional fraction as a double; return null for anything else."""
    return F.when(column(text).rlike(_DECIMAL_PATTERN), column(text).try_cast("double"))


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` case-insensitively; return null for anything else."""
    return F.when(
        column(text).rlike(r"(?i)^(true|false)\z"), column(text).try_cast("boolean")
    )


def _magnitude(value: ColumnOrName) -> Column:
    return F.abs(column(value).cast("double"))
