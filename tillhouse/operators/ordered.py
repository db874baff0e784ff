"""Running aggregates over ordered groups of any size.

A plain window sorts an entire group in one task. Here, oversized groups are range-partitioned into
consecutive blocks. The window runs within each block, and its result is combined with the partial
aggregates of the other blocks, stored as one row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.scratch import materialize
from tillhouse.session import max_group_rows

_BLOCK_COLUMN = "_block"

# Functions that merge two partial results of each supported aggregate. A sum over no rows is 0.
_COMBINERS = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
}


class RunningAggregate(NamedTuple):
    """Specification of a running aggregate. Create one with ``agg_preceding`` or ``agg_following``."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    direction: Callable[[str], Column]

    def frame(self, key: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        window = Window.partitionBy(*key).orderBy(*map(self.direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def agg_preceding(agg_func: Callable, value: Column | str) -> RunningAggregate:
    """Define an ``F.min``, ``F.max`` or ``F.sum`` of ``value`` over the group's rows before the current row."""
    return RunningAggregate(agg_func, value, F.asc)


def agg_following(agg_func: Callable, value: Column | str) -> RunningAggregate:
    """Define an ``F.min``, ``F.max`` or ``F.sum`` of ``value`` over the group's rows after the current row."""
    return RunningAggregate(agg_func, value, F.desc)


def prepare_ordered_groups(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop exact duplicates and partition ``df`` for ``with_running_aggregates``. Keys must be non-null.

    The result may include an internal block ID column. It is safe to filter rows and add columns, but select
    the output columns only after the last call to ``with_running_aggregates``.
    """
    max_rows = max_group_rows(df.sparkSession)
    large_groups = df.groupBy(*key).count().filter(F.col("count") > max_rows)
    large_row_count = large_groups.agg(F.sum("count")).first()[0]
    if not large_row_count:
        return df.repartition(*key).distinct()

    large_keys = materialize(large_groups.select(*key))
    small_df = materialize(lookup(df, large_keys, key, "anti").distinct()).withColumn(
        _BLOCK_COLUMN, F.lit(0)
    )
    num_blocks = 2 * large_row_count // max_rows
    large_df = (
        lookup(df, large_keys, key, "semi")
        .distinct()
        .repartitionByRange(num_blocks, *key, *order_by)
    )
    # Range boundaries are sampled, so materialize the block IDs to keep them stable across reads.
    return small_df.unionByName(
        materialize(large_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id() + 1))
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    specs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates to the output of ``prepare_ordered_groups``.

    ``key`` may be more granular than the key used to prepare the groups.
    """
    if _BLOCK_COLUMN not in df.columns:
        return df.withColumns(
            {
                name: _running_value(s, key, order_by, F.lit(None))
                for name, s in specs.items()
            }
        )

    block_key = [*key, _BLOCK_COLUMN]
    block_aggs = (
        df.filter(F.col(_BLOCK_COLUMN) > 0)
        .groupBy(*block_key)
        .agg(*[s.aggregate(s.value).alias(name) for name, s in specs.items()])
    )
    carry_cols = [
        s.aggregate(name).over(s.frame(key, [_BLOCK_COLUMN])).alias(name)
        for name, s in specs.items()
    ]
    carry_df = materialize(
        block_aggs.select(*block_key, F.struct(*carry_cols).alias("_carried"))
    )
    return (
        lookup(df, carry_df, block_key)
        .withColumns(
            {
                name: _running_value(s, block_key, order_by, F.col("_carried")[name])
                for name, s in specs.items()
            }
        )
        .drop("_carried")
    )


def _running_value(
    spec: RunningAggregate, key: Sequence[str], order_by: Sequence[str], carry: Column
) -> Column:
    return _COMBINERS[spec.aggregate](
        spec.aggregate(spec.value).over(spec.frame(key, order_by)), carry
    )
