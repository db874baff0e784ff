"""Order status marts: latest status, adjusted revenue and status transitions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import whole_seconds_between
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.incremental.events import EVENT_ORDER, ORDER, status_changes
from tillhouse.incremental.statuses import newest_event
from tillhouse.models.orders import COMPLETED
from tillhouse.models.staging import filter_dated_transactions
from tillhouse.operators.ordered import agg_preceding, with_running_aggregates
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.scratch import materialize


def with_latest_status(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``order_status`` and ``current_price`` from the latest event. The price defaults to the booked price.

    Both sides are already partitioned by transaction after aggregation, so the join needs no extra shuffle.
    """
    latest_events = events.groupBy(
        F.col("source_transaction_id").alias("transaction_id")
    ).agg(newest_event().alias("event"))
    event = F.col("event")
    status = F.when(event.isNull(), COMPLETED).otherwise(
        F.coalesce(event.order_status, F.lit("UNKNOWN"))
    )
    return transactions.join(latest_events, "transaction_id", "left").select(
        *transactions.columns,
        status.alias("order_status"),
        F.coalesce(event.new_final_price, "final_price").alias("current_price"),
    )


def revenue_after_changes(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Compare booked and current revenue by month, category and current status."""
    return (
        with_latest_status(filter_dated_transactions(transactions), events)
        .groupBy("order_month", "category", "order_status")
        .agg(
            F.count("*").alias("orders"),
            total("final_price").alias("booked_usd"),
            total("current_price").alias("current_usd"),
        )
        .withColumn(
            "change_usd", (F.col("current_usd") - F.col("booked_usd")).cast(TOTAL_TYPE)
        )
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions per status pair, with the median and maximum time spent in the previous status."""
    transition_keys = ["from_status", "to_status"]
    changes = with_running_aggregates(
        status_changes(events),
        ORDER,
        EVENT_ORDER,
        {"since": agg_preceding(F.max, "changed_at")},
    )
    transitions = materialize(
        changes.filter(F.col("since").isNotNull()).select(
            *ORDER,
            F.col("previous_status").alias("from_status"),
            F.col("order_status").alias("to_status"),
            whole_seconds_between("since", "changed_at").alias("seconds"),
        )
    )
    counts = transitions.groupBy(*transition_keys).agg(
        F.count("*").alias("transitions"), F.count_distinct(*ORDER).alias("orders")
    )
    quantiles = {"median_seconds": Fraction(1, 2), "max_seconds": Fraction(1)}
    return counts.join(
        exact_quantiles(transitions, transition_keys, "seconds", quantiles),
        transition_keys,
    )
