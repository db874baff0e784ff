"""Incremental loads of the order fact table, partitioned by order date."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.currency.rates import get_latest_rate
from tillhouse.functions.dates import UNKNOWN_MONTH, in_date_range, list_month_labels
from tillhouse.functions.keys import pack_key, surrogate_key, unpack_key
from tillhouse.incremental.loads import pending_loads
from tillhouse.models.declarations import ORDERS
from tillhouse.models.gathering import cluster_transactions_by_period
from tillhouse.models.orders import (
    by_merge_period,
    by_order_month,
    build_order_rows,
    candidate_partitions,
)
from tillhouse.models.staging import deduplicate_transactions
from tillhouse.operators.compare import count_differences, find_possibly_changed_keys
from tillhouse.operators.joins import sparse_lookup
from tillhouse.operators.merge import upsert_columns
from tillhouse.operators.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

MERGED_ORDERS_TABLE = "master.merged_orders"
MONTHLY_ORDERS_TABLE = "master.orders_by_month"

# Columns that a later load may update on an existing order.
UPDATED_COLUMNS = ("order_status", "original_final_price", "dbt_updated_at")

_MERGE_KEY = "order_master_id"
_HASH_KEYS = (
    _MERGE_KEY,
    "source_transaction_id",
    "user_master_id",
    "product_master_id",
)


def load_orders(
    warehouse: Warehouse,
    staged_df: DataFrame,
    rates_df: DataFrame,
    run_time: datetime,
    before: datetime | None = None,
) -> DataFrame:
    """Upsert pending loads into the fact table (one row per order) and return its contents."""
    table = warehouse.table(MERGED_ORDERS_TABLE, by_merge_period(warehouse.spark))
    load_window = pending_loads(table, staged_df, before)
    if not load_window.is_due:
        return table.read()
    pending_df = staged_df.filter(load_window.holds())
    batch_df = ORDERS.conform(
        build_order_rows(
            cluster_transactions_by_period(pending_df),
            get_latest_rate(rates_df),
            run_time,
        )
    )
    if load_window.is_first:
        table.gathered().replace(batch_df, **load_window.mark)
    else:
        pruning_options = {
            "within": candidate_partitions(table, pending_df),
            "loose": UNKNOWN_MONTH,
        }
        upsert_columns(
            table,
            batch_df,
            _MERGE_KEY,
            UPDATED_COLUMNS,
            gathered=True,
            **pruning_options,
            **load_window.mark
        )
    return table.read()


def write_orders_by_month(
    warehouse: Warehouse, orders: DataFrame, gathered: bool = False
) -> DataFrame:
    """Overwrite the copy of the fact table partitioned by order month and return its contents.

    Set ``gathered`` to skip the shuffle when the orders are already clustered by month.
    """
    table = warehouse.table(MONTHLY_ORDERS_TABLE, by_order_month())
    return (table.gathered() if gathered else table).replace(orders)


def read_orders_between(table: Table, start: date, end: date) -> DataFrame:
    """Read orders dated in ``[start, end)``. Other months are pruned without listing their files."""
    months = tuple(list_month_labels(start, end))
    partitions = [
        partition for partition in table.folders() if partition.startswith(months)
    ]
    return table.read_pieces(partitions).filter(in_date_range("order_date", start, end))


def compute_merge_drift(
    merged_df: DataFrame, staged_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Count, per column, the merged orders that differ from a full rebuild from ``staged_df``.

    Merges preserve most values as first inserted, so drift from corrections and new rates accumulates until the next
    rebuild. Each staged row is checked against its stored order; mismatched orders are rebuilt and compared by column.
    """
    rate = get_latest_rate(rates_df)
    compare_columns = [
        name
        for name in ORDERS.columns
        if name not in (_MERGE_KEY, "dbt_processed_at", "dbt_updated_at")
    ]

    def pack_hash_keys(orders: DataFrame) -> DataFrame:
        return orders.withColumns({name: pack_key(name) for name in _HASH_KEYS})

    stored_df, source_df = pack_hash_keys(merged_df), staged_df.withColumn(
        _MERGE_KEY, pack_key(surrogate_key("transaction_id"))
    )
    candidates_df = materialize(
        find_possibly_changed_keys(
            stored_df,
            pack_hash_keys(build_order_rows(staged_df, rate, datetime.min)),
            _MERGE_KEY,
            compare_columns,
        )
    )
    unchanged_count = merged_df.count() - candidates_df.filter("is_stored").count()
    stored_df, source_df = (
        sparse_lookup(df, candidates_df.select(_MERGE_KEY), [_MERGE_KEY], "semi")
        for df in (stored_df, source_df)
    )
    rebuilt_df = pack_hash_keys(
        build_order_rows(deduplicate_transactions(source_df), rate, datetime.min)
    )
    return count_differences(
        stored_df, rebuilt_df, _MERGE_KEY, compare_columns
    ).withColumns(
        {
            "compared_rows": F.col("compared_rows") + unchanged_count,
            "example_key": unpack_key("example_key"),
        }
    )
