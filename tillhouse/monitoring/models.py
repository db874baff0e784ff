"""Master table monitors, computed from staged lines without building the full tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.currency.rates import get_latest_rate, null_rate
from tillhouse.functions.keys import surrogate_key
from tillhouse.models.declarations import ORDERS, PRODUCTS, USERS
from tillhouse.models.orders import build_orders_per_listing
from tillhouse.models.staging import STAGING, with_packed_ids
from tillhouse.monitoring.monitors import check_null_rate_drift, check_duplicate_keys
from tillhouse.operators.frames import union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.scratch import materialize
from tillhouse.schedule import YEAR_END_RUN

# The critical columns of each master table.
MONITORED_COLUMNS = {
    ORDERS.name: (
        "order_date",
        "payment_method",
        "discount_percentage",
        "final_price_gbp",
    ),
    USERS.name: ("first_purchase_date",),
    PRODUCTS.name: ("first_sold_date",),
}


class Outlines(NamedTuple):
    """Staged lines and the minimal dimensions derived from them: keys, first purchase dates and last load times."""

    staged: DataFrame
    users: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, staged: DataFrame) -> "Outlines":
        def build_dimension(first_date_column: str, *keys: Column | str) -> DataFrame:
            aggregates = F.min("purchase_date").alias(first_date_column), F.max(
                "loaded_at"
            ).alias("loaded_at")
            return materialize(staged.groupBy(*keys).agg(*aggregates))

        users, products = run_concurrently(
            staged.sparkSession,
            lambda: build_dimension(
                "first_purchase_date", F.col("user_id").alias("source_user_id")
            ),
            lambda: build_dimension(
                "first_sold_date",
                F.col("product_id").alias("source_product_id"),
                "category",
            ),
        )
        return cls(
            staged,
            users,
            products.withColumn(
                "product_master_id", surrogate_key("source_product_id")
            ),
        )

    def null_drifts(self, rates: DataFrame) -> DataFrame:
        orders = build_orders_per_listing(
            self.staged,
            self.products,
            get_latest_rate(rates),
            YEAR_END_RUN,
            own_products=True,
        )
        models = {
            ORDERS.name: orders.withColumnRenamed("source_loaded_at", "loaded_at"),
            USERS.name: self.users,
            PRODUCTS.name: self.products,
        }
        return union_all(
            check_null_rate_drift(
                name, models[name], "loaded_at", MONITORED_COLUMNS[name]
            )
            for name in models
        )

    def duplicate_rates(self) -> DataFrame:
        lines = with_packed_ids(self.staged)
        orders = build_orders_per_listing(
            lines, self.products, null_rate(), YEAR_END_RUN, own_products=True
        )
        return union_all(
            [
                check_duplicate_keys(STAGING, lines, "transaction_id"),
                check_duplicate_keys(USERS.name, self.users, "source_user_id"),
                check_duplicate_keys(PRODUCTS.name, self.products, "source_product_id"),
                check_duplicate_keys(ORDERS.name, orders, "source_transaction_id"),
            ]
        )
