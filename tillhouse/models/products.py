"""The product dimension."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import instant
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import rounded_mean
from tillhouse.models.declarations import SOURCE_SYSTEM
from tillhouse.models.repeats import IdPacker, distinct_count_correction
from tillhouse.models.staging import with_packed_ids
from tillhouse.operators.joins import partition_unless_hot


def build_products(
    staged: DataFrame, run_time: datetime, packing: IdPacker = with_packed_ids
) -> DataFrame:
    """Aggregate sales metrics per product and category.

    The surrogate key hashes only the product id. A product sold under several categories therefore has several
    rows with the same key, which the uniqueness tests report. The mean discount is rounded to two decimals and
    then to a whole percent. ``packing`` only reduces the shuffle size.
    """
    group_keys = ["product_id", "category"]
    aggregates = (
        F.count_distinct("user_id").alias("unique_customers"),
        rounded_mean("price").alias("avg_price"),
        F.zeroifnull(F.round(rounded_mean("discount_percentage")).cast("long")).alias(
            "avg_discount_pct"
        ),
        F.min("purchase_date").alias("first_sold_date"),
        F.max("purchase_date").alias("last_sold_date"),
    )
    # One aggregation with both distinct counts would triple every row, with all its columns, before the shuffle.
    # Instead, count transactions with a partition-local dense rank, or in a separate aggregation for hot keys.
    regular_lines, hot_lines = partition_unless_hot(staged, group_keys, packing)
    transaction_rank = (
        F.dense_rank()
        .over(Window.partitionBy(group_keys).orderBy("transaction_id"))
        .cast("long")
    )
    count_from_rank, distinct_count = (
        count + distinct_count_correction()
        for count in (F.max("sale"), F.count_distinct("transaction_id"))
    )
    metrics = (
        regular_lines.withColumn("sale", transaction_rank)
        .groupBy(group_keys)
        .agg(count_from_rank.alias("times_sold"), *aggregates)
    )
    hot_sales = hot_lines.groupBy(group_keys).agg(distinct_count.alias("times_sold"))
    metrics = metrics.unionByName(
        hot_sales.join(
            hot_lines.groupBy(group_keys).agg(*aggregates), group_keys, "left"
        )
    )
    return metrics.select(
        surrogate_key("product_id").alias("product_master_id"),
        F.col("product_id").alias("source_product_id"),
        *metrics.drop("product_id").columns,
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        instant(run_time).alias("dbt_valid_from"),
        instant(None).alias("dbt_valid_to"),
        F.lit(True).alias("is_current"),
    )
