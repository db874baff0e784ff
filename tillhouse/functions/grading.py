"""Threshold checks that classify a metric as pass, warn or error."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "pass"
WARN = "warn"
ERROR = "error"
NO_BASELINE = "no_baseline"
NO_DATA = "no_data"


class Thresholds(NamedTuple):
    """Warning and error thresholds. A metric must be strictly greater than a threshold to breach it."""

    warn: Fraction | int
    error: Fraction | int


def grade(
    value: Column,
    thresholds: Thresholds,
    *,
    per: Column | int = 1,
    missing: str = ERROR
) -> Column:
    """Return the status of the integer ratio ``value / per``, cross-multiplying to keep the comparison exact."""

    def exceeds(threshold: Fraction | int) -> Column:
        return value * threshold.denominator > F.lit(per) * threshold.numerator

    return (
        F.when(value.isNull() | F.lit(per).isNull(), missing)
        .when(exceeds(thresholds.error), ERROR)
        .when(exceeds(thresholds.warn), WARN)
        .otherwise(PASS)
    )
