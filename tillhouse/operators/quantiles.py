"""Exact quantiles that, unlike Spark's ``percentile``, do not buffer all of a group's values in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import (
    agg_preceding,
    agg_following,
    prepare_ordered_groups,
    with_running_aggregates,
)
from tillhouse.operators.scratch import materialize


def exact_quantiles(
    df: DataFrame, key: Sequence[str], value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute the named discrete quantiles per key, ignoring null values.

    Quantile ``q`` is the smallest value whose cumulative share of the rows is at least ``q``.
    """
    histogram = materialize(
        df.filter(F.col(value_col).isNotNull()).groupBy(*key, value_col).count()
    )
    ranked = with_running_aggregates(
        prepare_ordered_groups(histogram, key, [value_col]),
        key,
        [value_col],
        {
            "below": agg_preceding(F.sum, "count"),
            "above": agg_following(F.sum, "count"),
        },
    )
    cumulative_count = F.col("below") + F.col("count")
    total_count = cumulative_count + F.col("above")
    return ranked.groupBy(*key).agg(
        *[
            F.min(
                F.when(
                    cumulative_count * q.denominator >= total_count * q.numerator,
                    F.col(value_col),
                )
            ).alias(name)
            for name, q in quantiles.items()
        ]
    )
