"""The user dimension."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import instant
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import fit
from tillhouse.models.declarations import SOURCE_SYSTEM, USERS
from tillhouse.models.repeats import IdPacker, distinct_count_correction
from tillhouse.models.staging import with_packed_ids
from tillhouse.operators.joins import partition_unless_hot

# Minimum order count for each customer segment, highest tier first.
SEGMENT_MIN_ORDERS = {"VIP": 10, "LOYAL": 5, "REPEAT": 2, "NEW": 0}


def customer_segment(orders: Column) -> Column:
    return F.coalesce(
        *[
            F.when(orders >= min_orders, segment)
            for segment, min_orders in SEGMENT_MIN_ORDERS.items()
        ]
    )


def user_metrics(staged: DataFrame, orders: Column | None = None) -> DataFrame:
    """Aggregate purchase metrics per user_id. Duplicate lines add to lifetime value but not to the order count.

    Spark counts distinct transactions by first grouping on user and transaction together, so a hot key such as a
    shared account is spread over all tasks. ``orders`` overrides that count when duplicates are already flagged.
    """
    return staged.groupBy("user_id").agg(
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        (F.count_distinct("transaction_id") if orders is None else orders).alias(
            "total_orders"
        ),
        F.sum("final_price").alias("lifetime_value"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def user_profiles(metrics: DataFrame) -> DataFrame:
    """Add the surrogate key and customer segment to the output of ``user_metrics``."""
    return metrics.select(
        surrogate_key("user_id").alias("user_master_id"),
        F.col("user_id").alias("source_user_id"),
        "first_purchase_date",
        "last_purchase_date",
        "total_orders",
        fit(F.col("lifetime_value")).alias("lifetime_value"),
        customer_segment(F.col("total_orders")).alias("customer_segment"),
        "last_loaded_at",
    )


def build_user_rows(metrics: DataFrame, run_time: datetime) -> DataFrame:
    """Convert the output of ``user_metrics`` to current, non-deleted dimension rows."""
    audit_columns = {
        "source_system": F.lit(SOURCE_SYSTEM),
        "dbt_valid_from": instant(run_time),
        "dbt_valid_to": instant(None),
        "is_current": F.lit(True),
        "is_deleted": F.lit(False),
        "deleted_at": instant(None),
        "deleted_reason": F.lit(None).cast("string"),
    }
    return user_profiles(metrics).withColumns(audit_columns).select(*USERS.columns)


def build_users(
    staged: DataFrame, run_time: datetime, packing: IdPacker = with_packed_ids
) -> DataFrame:
    """Build one row per normalised user id with the ``USERS`` schema. ``packing`` only reduces shuffle size."""
    regular_rows, hot_key_rows = partition_unless_hot(staged, ["user_id"], packing)
    order_count = F.count_distinct("transaction_id") + distinct_count_correction()
    return build_user_rows(
        user_metrics(regular_rows, order_count).unionByName(
            user_metrics(hot_key_rows, order_count)
        ),
        run_time,
    )


def with_deletions(users: DataFrame, deletions: DataFrame) -> DataFrame:
    """Soft-delete the users in ``deletions``, setting ``deleted_at`` and ``deleted_reason`` and nulling the source id."""
    deletion = F.col("deletion")
    deletion_lookup = deletions.select(
        "user_master_id", F.struct("deleted_at", "deleted_reason").alias("deletion")
    )
    soft_delete_values = {
        "source_user_id": F.lit(None),
        "is_deleted": F.lit(True),
        "deleted_at": deletion.deleted_at,
        "deleted_reason": deletion.deleted_reason,
    }
    should_delete = deletion.isNotNull() & ~F.col("is_deleted")
    updates = {
        name: F.when(should_delete, value).otherwise(F.col(name))
        for name, value in soft_delete_values.items()
    }
    return (
        users.join(deletion_lookup, "user_master_id", "left")
        .withColumns(updates)
        .select(users.columns)
    )
