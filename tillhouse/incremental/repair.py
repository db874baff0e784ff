"""Late-arriving dimensions: load orders with a missing user or product, and repair their foreign keys later."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.orders import (
    by_merge_period,
    nullify_orphan_keys,
    build_order_rows,
)
from tillhouse.operators.merge import labels_of, upsert
from tillhouse.operators.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# Maps each foreign key column to the column that holds its value until the key is resolved.
_PENDING_KEY_COLUMNS = {
    "user_master_id": "awaited_user_key",
    "product_master_id": "awaited_product_key",
}


def get_early_orders_table(warehouse: Warehouse) -> Table:
    """Return the order fact table that may be loaded ahead of its dimensions."""
    return warehouse.table(
        "master.orders_with_orphans", by_merge_period(warehouse.spark)
    )


def _resolve_pending_keys(
    orders_df: DataFrame, users_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Move each pending key that exists in its dimension into the foreign key column."""
    for (key_column, pending_column), dimension_df in zip(
        _PENDING_KEY_COLUMNS.items(), (users_df, products_df)
    ):
        dimension_keys_df = dimension_df.select(F.col(key_column).alias("found"))
        orders_df = (
            nullify_orphan_keys(
                orders_df.withColumn("found", F.col(pending_column)),
                dimension_keys_df,
                "found",
            )
            .withColumns(
                {
                    key_column: F.coalesce(key_column, "found"),
                    pending_column: F.when(
                        F.col("found").isNull(), F.col(pending_column)
                    ),
                }
            )
            .drop("found")
        )
    return orders_df


def build_orders_with_orphans(
    transactions_df: DataFrame,
    users_df: DataFrame,
    products_df: DataFrame,
    rate: Column,
    run_time: datetime,
) -> DataFrame:
    """Build one order per transaction, leaving a foreign key null if it isn't in its dimension yet."""
    unresolved_df = (
        build_order_rows(transactions_df, rate, run_time)
        .withColumns(
            {
                pending_column: F.col(key_column)
                for key_column, pending_column in _PENDING_KEY_COLUMNS.items()
            }
        )
        .withColumns(
            {
                key_column: F.lit(None).cast("string")
                for key_column in _PENDING_KEY_COLUMNS
            }
        )
    )
    return _resolve_pending_keys(unresolved_df, users_df, products_df)


def repair_orphans(
    table: Table, users_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Retry missing key lookups, rewrite the partitions with resolved keys, and return each orphan's repair status."""
    stored_df = table.read()
    is_user_missing, is_product_missing = (
        F.col(key_column).isNull() for key_column in _PENDING_KEY_COLUMNS
    )
    orphans_df = stored_df.filter(is_user_missing | is_product_missing).withColumns(
        {"user_was_missing": is_user_missing, "product_was_missing": is_product_missing}
    )
    retried_df = materialize(_resolve_pending_keys(orphans_df, users_df, products_df))
    has_resolved_key = (F.col("user_was_missing") & ~is_user_missing) | (
        F.col("product_was_missing") & ~is_product_missing
    )
    repaired_df = retried_df.filter(has_resolved_key).select(stored_df.columns)
    upsert(
        table,
        repaired_df,
        "order_master_id",
        within=labels_of(repaired_df, table.partition.label),
    )
    return retried_df.select(
        "order_master_id",
        *_PENDING_KEY_COLUMNS,
        "user_was_missing",
        "product_was_missing",
        (~is_user_missing & ~is_product_missing).alias("repaired"),
    )
