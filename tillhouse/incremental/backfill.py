"""Backfills of the persisted staging table by purchase date range."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import in_date_range, month_label, list_month_labels
from tillhouse.sources.tables import Partition, Table
from tillhouse.sources.warehouse import Warehouse


def get_staged_table(warehouse: Warehouse) -> Table:
    """Return the persisted staging table, partitioned by purchase month."""
    return warehouse.table(
        "staging.transactions",
        Partition("purchase_month", month_label("purchase_date")),
    )


def backfill(table: Table, staged_df: DataFrame, start: date, end: date) -> DataFrame:
    """Overwrite the purchases dated in ``[start, end)`` and return the updated table.

    Only the month partitions that overlap the range are rewritten. Their rows outside the range are preserved,
    and all affected partitions are replaced in a single commit.
    """
    if start >= end:
        raise ValueError(f"the range from {start} to {end} holds no day")
    months = list_month_labels(start, end)
    in_range = in_date_range("purchase_date", start, end)
    retained_df = table.read_or_empty(staged_df.schema, months).filter(~in_range)
    table.replace_partitions(
        staged_df.filter(in_range), months, carried_over=retained_df
    )
    return table.read()
