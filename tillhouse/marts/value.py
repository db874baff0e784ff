"""Net customer lifetime value.

The user dimension's lifetime value includes duplicate lines, ignores refunds and covers only the main storefront.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import pack_key, unpack_key
from tillhouse.functions.money import total
from tillhouse.marts.storefronts import REGIONAL


def compute_net_user_values(orders: DataFrame) -> DataFrame:
    """Sum booked and net GBP per user over the storefronts' ``current_orders``.

    Each transaction counts once, as the input is already deduplicated. An amount with no effective exchange rate is
    excluded from the totals, and its order is counted as ``unconverted``.
    """
    users = orders.groupBy(pack_key("user_master_id").alias("user_key")).agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("storefront") == REGIONAL).alias("regional_transactions"),
        F.count_if(F.col("booked_gbp").isNull() | F.col("net_gbp").isNull()).alias(
            "unconverted"
        ),
        *[total(name).alias(name) for name in ("booked_gbp", "net_gbp")],
    )
    return users.select(
        unpack_key("user_key").alias("user_master_id"), *users.drop("user_key").columns
    )
