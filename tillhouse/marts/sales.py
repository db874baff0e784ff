"""Sales marts: order headers, revenue rollups and best-selling products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.currency.rates import convert_amounts_to_gbp
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import total
from tillhouse.models.staging import filter_dated_transactions
from tillhouse.operators.scratch import materialize


def roll_up_orders(transactions: DataFrame, rate: Column) -> DataFrame:
    """Aggregate transactions into order headers. The source has no order id, so the grain is user and day."""
    gbp_amounts = convert_amounts_to_gbp(rate)
    min_method = F.min("payment_method")
    max_method = F.max("payment_method")
    headers = (
        filter_dated_transactions(transactions)
        .withColumns(gbp_amounts)
        .groupBy("user_id", F.col("purchase_date").alias("order_date"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("product_id").alias("product_count"),
            total("final_price").alias("final_price_usd"),
            *[total(name).alias(name) for name in gbp_amounts],
            F.when(min_method != max_method, "MIXED")
            .otherwise(min_method)
            .alias("payment_method"),
        )
    )
    return headers.select(
        surrogate_key("user_id").alias("user_master_id"),
        *headers.drop("user_id").columns,
    )


def revenue_with_subtotals(transactions: DataFrame, rate: Column) -> DataFrame:
    """Roll up GBP revenue by month, category and payment method, with subtotals and a grand total."""
    level = (
        F.when(F.grouping("order_month") == 1, "total")
        .when(F.grouping("category") == 1, "month")
        .when(F.grouping("payment_method") == 1, "category")
        .otherwise("payment")
    )
    totals = (
        filter_dated_transactions(transactions)
        .withColumns(convert_amounts_to_gbp(rate))
        .rollup("order_month", "category", "payment_method")
        .agg(
            level.alias("level"),
            F.count("*").alias("transactions"),
            F.count_distinct("user_id").alias("buyers"),
            total("final_price_gbp").alias("revenue_gbp"),
            total("discount_amount_gbp").alias("discount_gbp"),
        )
    )
    return totals.select("level", *totals.drop("level").columns)


def best_sellers(transactions: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` products by revenue for each month and category, with the category's total revenue.

    Category revenue is joined rather than summed in the window. With only a rank in the window, Spark applies
    the top-N limit in each task before the shuffle, so no task sorts a whole category.
    """
    group_key = ["order_month", "category"]
    products = materialize(
        filter_dated_transactions(transactions)
        .groupBy(*group_key, "product_id")
        .agg(
            total("final_price").alias("revenue_usd"),
            F.count("*").alias("times_sold"),
            F.count_distinct("user_id").alias("unique_customers"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_key).orderBy(F.desc("revenue_usd"), "product_id")
    )
    return (
        products.select(
            *group_key, rank.alias("product_rank"), *products.drop(*group_key).columns
        )
        .filter(F.col("product_rank") <= top)
        .join(
            products.groupBy(*group_key).agg(
                total("revenue_usd").alias("category_revenue_usd")
            ),
            group_key,
        )
    )
