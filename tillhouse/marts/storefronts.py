"""Unified order fact table for the main and regional storefronts, with net amounts as of each order's latest event."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.currency.conversion import clean_currency, stage_regional
from tillhouse.currency.rates import SOURCE_CURRENCY, with_rate_to_gbp
from tillhouse.functions.keys import surrogate_key, unpack_key
from tillhouse.functions.money import TOTAL_TYPE, convert_amount
from tillhouse.incremental.events import EVENT_ORDER, key_events
from tillhouse.models.orders import COMPLETED
from tillhouse.models.staging import DEDUP_ORDER, with_packed_ids
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup, build_bloom_splitter
from tillhouse.sources.inputs import (
    PURCHASES,
    REGIONAL_EVENTS,
    REGIONAL_PURCHASES,
    STATUS_EVENTS,
    read_input,
)
from tillhouse.sources.warehouse import Warehouse

STOREFRONT_ORDERS_TABLE = "marts.storefront_orders"
ORPHAN_EVENTS_TABLE = "marts.storefront_events_without_order"

MAIN, REGIONAL = "MAIN", "REGIONAL"
ORDER_KEY = ["storefront", "transaction_id"]


def read_storefronts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both storefronts as one row per purchase line ``delivery`` or status ``event``, with its load time.

    Both columns are structs with fields ordered by precedence, so the maximum per order is the current record.
    """

    def build_facts(storefront: str, lines: DataFrame, events: DataFrame) -> DataFrame:
        delivery = F.struct(
            F.col("currency").isNotNull().alias("has_currency"),
            *DEDUP_ORDER,
            "currency"
        )
        event = F.struct(*EVENT_ORDER, "order_status", "new_final_price", "currency")
        deliveries = stage_regional(lines).select(
            "transaction_id", "loaded_at", delivery.alias("delivery")
        )
        changes = key_events(events, clean_currency()).select(
            F.col("source_transaction_id").alias("transaction_id"),
            "loaded_at",
            event.alias("event"),
        )
        return union_all([deliveries, changes]).withColumn(
            "storefront", F.lit(storefront)
        )

    main, regional = (
        [read_input(spark, data_dir, name) for name in names]
        for names in ((PURCHASES, STATUS_EVENTS), (REGIONAL_PURCHASES, REGIONAL_EVENTS))
    )
    main_usd = [df.withColumn("currency", F.lit(SOURCE_CURRENCY)) for df in main]
    return build_facts(MAIN, *main_usd).unionByName(build_facts(REGIONAL, *regional))


def latest_state_aggregates() -> list[Column]:
    """Return aggregates for an order's current delivery and event. Duplicates are reduced before the shuffle."""
    return [F.max(name).alias(name) for name in ("delivery", "event")]


def with_order_amounts(states: DataFrame, rates: DataFrame) -> DataFrame:
    """Keep rows with a delivery and add currencies, status and amounts. Both amounts use the order date's rates."""
    delivery = F.col("delivery")
    event = F.col("event")
    is_repriced = event.new_final_price.isNotNull()
    orders = states.filter(delivery.isNotNull()).withColumns(
        {
            "purchase_date": delivery.purchase_date,
            "final_price": delivery.final_price,
            "order_status": F.when(event.isNull(), COMPLETED).otherwise(
                event.order_status
            ),
            "net_currency": F.coalesce(
                F.when(is_repriced, event.currency), delivery.currency
            ),
            "net_amount": F.coalesce(event.new_final_price, delivery.final_price),
        }
    )
    conversions = {
        "net_gbp": ("net_amount", F.col("net_currency")),
        "booked_gbp": ("final_price", delivery.currency),
    }
    for output_col, (amount_col, currency) in conversions.items():
        orders_with_rate = with_rate_to_gbp(
            orders.withColumn("currency", currency), rates
        )
        orders = orders_with_rate.withColumn(
            output_col, convert_amount(amount_col, F.col("rate"), TOTAL_TYPE)
        ).drop("rate")
    return orders


def current_orders(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per storefront and transaction. Lines and events are aggregated together to avoid a join."""
    return with_order_amounts(
        with_packed_ids(facts).groupBy(ORDER_KEY).agg(*latest_state_aggregates()), rates
    ).select(
        "storefront",
        surrogate_key(unpack_key("transaction_id")).alias("order_master_id"),
        surrogate_key("delivery.user_id").alias("user_master_id"),
        surrogate_key("delivery.product_id").alias("product_master_id"),
        F.col("purchase_date").alias("order_date"),
        "currency",
        "final_price",
        "order_status",
        "net_currency",
        "net_amount",
        "booked_gbp",
        "net_gbp",
    )


def publish_storefront_orders(
    warehouse: Warehouse, facts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Overwrite the stored ``current_orders`` and return them. Orphan events are quarantined first."""

    def quarantine_orphan_events(orders: DataFrame) -> None:
        join_keys = ["storefront", "order_master_id"]
        events = facts.filter(F.col("event").isNotNull()).withColumn(
            "order_master_id", surrogate_key("transaction_id")
        )
        candidate_orders, _ = build_bloom_splitter(events, join_keys)(
            orders.select(join_keys)
        )
        orphan_events = lookup(
            events.select(*join_keys, "event.*", "loaded_at"),
            candidate_orders,
            join_keys,
            "anti",
        )
        warehouse.table(ORPHAN_EVENTS_TABLE).replace(orphan_events.distinct())

    return warehouse.table(STOREFRONT_ORDERS_TABLE).replace(
        current_orders(facts, rates), quarantine_orphan_events
    )
