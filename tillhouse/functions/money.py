"""Exact decimal arithmetic. Ties always round away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(18,6)"


def fit(value: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Cast a number and raise on overflow, even if the session would otherwise return null."""
    message = F.concat(value.cast("string"), F.lit(f" does not fit {data_type}"))
    return F.coalesce(
        value.try_cast(data_type), F.when(value.isNotNull(), F.raise_error(message))
    )


def convert_amount(
    amount_column: str, rate: Column, data_type: str = AMOUNT_TYPE
) -> Column:
    """Multiply an amount by an exchange rate and round to two decimals. Returns null if the rate is null."""
    return fit(F.round(F.col(amount_column) * rate, 2), data_type)


def total(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of the non-null amounts."""
    return F.sum(amount).cast(TOTAL_TYPE)


def rounded_quotient(amount_sum: Column, count: Column) -> Column:
    """Divide a two-decimal sum by a count, rounding once to two decimals. Returns null if the count is 0.

    Decimal division rounds to six decimals first, which can push a quotient just below a tie up to it.
    Integer division in hundredths avoids this double rounding.
    """
    rounding_offset = F.when(amount_sum < 0, -count).otherwise(count)
    hundredths = F.call_function(
        "div",
        amount_sum.cast("decimal(32,2)") * 200 + rounding_offset,
        F.nullifzero(count) * 2,
    )
    return fit(hundredths * F.expr("0.01"))


def rounded_mean(amount: Column | str) -> Column:
    """Return an aggregate expression for the mean of the non-null amounts, rounded once to two decimals."""
    return rounded_quotient(F.sum(amount), F.count(amount))
