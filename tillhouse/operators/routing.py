"""Route rows to a target table and a rejects table in a single pass over the input."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tillhouse.operators.scratch import CODEC
from tillhouse.sources.tables import Table


class Destination(NamedTuple):
    """A target table and the input columns included in its schema."""

    table: Table
    columns: Sequence[str]


def route_rows(
    df: DataFrame,
    is_rejected: Column,
    *,
    good: Destination,
    bad: Destination,
    batch: str | None = None,
) -> None:
    """Write each row to one of two tables based on ``is_rejected``, which must not be null.

    Both tables are overwritten, or appended to exactly once if ``batch`` is given. The rejects are published
    first, so a load is never visible without its rejected rows.
    """
    path = good.table.new_path()
    all_columns = dict.fromkeys([*good.columns, *bad.columns])
    df.select(*all_columns, is_rejected.alias("is_bad")).write.partitionBy(
        "is_bad"
    ).parquet(path, compression=CODEC)
    for (table, columns), partition_value in ((bad, "true"), (good, "false")):
        table.take_over(
            f"{path}/is_bad={partition_value}", df.select(*columns).schema, batch
        )
