"""Rounding, ratios and sums with the null handling and floating-point tolerance shared by all views."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums vary slightly with the order of addition. Values this close to a threshold
# are treated as equal to it, so that results do not depend on how rows were partitioned.
TOLERANCE = 1e-9

# Doubles of this magnitude or greater have no fractional part to round.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def round_half_up(value: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimal places, with ties towards positive infinity."""
    scale = 10.0**digits
    rounded = F.floor(value * scale + (0.5 + TOLERANCE * scale)) / scale
    return F.when(F.abs(value) < _MIN_INTEGRAL_DOUBLE / scale, rounded).otherwise(value)


def round_half_away(value: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimal places, with ties away from zero. Never returns negative zero."""
    return F.signum(value) * round_half_up(F.abs(value), digits) + 0.0


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percent change relative to the signed ``baseline``, or null if the baseline is null or zero."""
    return F.when(
        F.abs(baseline) > TOLERANCE, F.try_divide(value - baseline, baseline) * 100
    )


def meets_target(progress: Column, target: Column) -> Column:
    """Check whether ``progress`` is at least ``target``, within ``TOLERANCE``."""
    return progress >= target - TOLERANCE


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))
