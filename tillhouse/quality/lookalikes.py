"""Detect duplicate customers in the user dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import total
from tillhouse.functions.text import remove_invisible_chars
from tillhouse.models.users import customer_segment
from tillhouse.operators.joins import lookup
from tillhouse.operators.scratch import materialize


def find_merge_candidates(users: DataFrame) -> DataFrame:
    """Return users whose IDs differ only by invisible characters, with the totals and segment a merge would produce.

    Staging preserves tabs and non-breaking spaces, so a pasted ID can create a duplicate user and split a customer's
    orders. The merged surrogate key is derived from the cleaned ID, so it stays stable as new variants appear.
    """
    cleaned = users.withColumn(
        "visible_id", remove_invisible_chars("source_user_id")
    ).filter(F.col("visible_id") != "")
    order_count = F.sum("total_orders")
    merged = cleaned.groupBy("visible_id").agg(
        F.count("*").alias("merged_users"),
        order_count.alias("merged_orders"),
        total("lifetime_value").alias("merged_value"),
        customer_segment(order_count).alias("merged_segment"),
    )
    return lookup(
        cleaned,
        materialize(merged.filter(F.col("merged_users") > 1)),
        ["visible_id"],
        "inner",
    ).select(
        "user_master_id",
        "total_orders",
        "customer_segment",
        surrogate_key("visible_id").alias("merged_user_master_id"),
        *merged.drop("visible_id").columns,
    )
