"""Point-in-time GBP revenue closes. Late-arriving purchases and refunds are posted to later closes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import instant, loaded_before, month_label
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.marts.storefronts import (
    ORDER_KEY,
    latest_state_aggregates,
    with_order_amounts,
)
from tillhouse.models.staging import with_packed_ids
from tillhouse.operators.frames import empty_frame
from tillhouse.operators.versions import runs_due
from tillhouse.sources.warehouse import Warehouse

LEDGER_TABLE = "marts.revenue_closes"

_LEDGER_KEY = ["storefront", "order_month"]
# Balance columns carry forward to later closes. Count columns apply to a single close.
_BALANCE_COLUMNS = ("orders", "unconverted_orders", "balance_gbp")
_COUNT_COLUMNS = ("new_orders", "restated_orders")
# Deliveries in different closes have different load times, so the first two fields determine their sort order.
# The remaining fields are used to compute their value.
_CARRIED_FIELDS = (
    "has_currency",
    "loaded_at",
    "purchase_date",
    "final_price",
    "currency",
)


def close_revenue(
    warehouse: Warehouse,
    facts: DataFrame,
    rates: DataFrame,
    close_times: Sequence[datetime],
) -> DataFrame:
    """Atomically append the closes that are later than the last stored close, and return the ledger.

    ``facts`` come from ``read_storefronts`` and are read once, however many closes are pending. Stored closes are
    immutable, and the first new close posts against the stored balances, so postings always sum to the balance.
    """
    ledger = warehouse.table(LEDGER_TABLE)
    last_close = ledger.moment("last_run")
    pending = runs_due(ledger, close_times)
    if pending:
        is_pending = F.col("closed_at") >= instant(pending[0])
        balances = _compute_balances(
            facts, rates, [last_close, *pending] if last_close else pending
        ).filter(is_pending)
        existing = (
            ledger.read().drop("posted_gbp")
            if last_close
            else empty_frame(warehouse.spark, balances.schema)
        )
        previous_balance = F.lag("balance_gbp", default=0).over(
            Window.partitionBy(_LEDGER_KEY).orderBy("closed_at")
        )
        entries = balances.unionByName(
            existing.filter(F.col("closed_at") == instant(last_close))
        ).withColumn(
            "posted_gbp", (F.col("balance_gbp") - previous_balance).cast(TOTAL_TYPE)
        )
        ledger.append(
            entries.filter(is_pending & (F.col("orders") > 0)),
            pending[-1].isoformat(),
            last_run=pending[-1],
        )
    return ledger.read()


def _compute_balances(
    facts: DataFrame, rates: DataFrame, close_times: Sequence[datetime]
) -> DataFrame:
    """Compute balances per storefront, order month and close, summing deltas from the closes where an order changed."""
    first_close = F.coalesce(
        *[
            F.when(loaded_before(close_time), i)
            for i, close_time in enumerate(close_times)
        ]
    )
    loaded_facts = with_packed_ids(facts.filter(loaded_before(close_times[-1])))
    delivery = F.col("delivery")
    pruned_delivery = F.when(
        delivery.isNotNull(),
        F.struct(*[delivery[name].alias(name) for name in _CARRIED_FIELDS]),
    )
    updates = (
        loaded_facts.groupBy(*ORDER_KEY, first_close.alias("close"))
        .agg(*latest_state_aggregates())
        .withColumn("delivery", pruned_delivery)
    )
    order_window = Window.partitionBy(ORDER_KEY).orderBy("close")
    states = with_order_amounts(
        updates.withColumns(
            {name: F.max(name).over(order_window) for name in ("delivery", "event")}
        ),
        rates,
    )
    state = F.struct(month_label("purchase_date").alias("order_month"), "net_gbp")
    transitions = states.select(
        "storefront",
        "close",
        state.alias("now"),
        F.lag(state).over(order_window).alias("was"),
    )

    # Each transition posts the order's new state and reverses its previous state.
    current = F.col("now")
    previous = F.col("was")
    sign = F.col("sign")
    posting = F.when(sign > 0, current).otherwise(previous)
    deltas = (
        transitions.withColumn("sign", F.explode(F.lit([1, -1])))
        .filter(posting.isNotNull())
        .groupBy("storefront", posting.order_month.alias("order_month"), "close")
        .agg(
            F.sum(sign).alias("orders"),
            F.sum(sign * posting.net_gbp.isNull().cast("int")).alias(
                "unconverted_orders"
            ),
            F.zeroifnull(F.sum(sign.cast("byte") * posting.net_gbp))
            .cast(TOTAL_TYPE)
            .alias("balance_gbp"),
            F.count_if(previous.isNull()).alias("new_orders"),
            F.count_if(
                (sign > 0)
                & previous.isNotNull()
                & ~current.net_gbp.eqNullSafe(previous.net_gbp)
            ).alias("restated_orders"),
        )
    )
    closed_at = F.array(*map(instant, close_times))[F.col("later")].alias("closed_at")
    carried_forward = deltas.withColumn(
        "later", F.explode(F.sequence("close", F.lit(len(close_times) - 1)))
    )
    totals = carried_forward.groupBy(closed_at, *_LEDGER_KEY).agg(
        *[F.sum(name).alias(name) for name in _BALANCE_COLUMNS],
        *[
            F.sum(
                F.when(F.col("later") == F.col("close"), F.col(name)).otherwise(0)
            ).alias(name)
            for name in _COUNT_COLUMNS
        ],
    )
    return totals.select(
        "closed_at",
        *_LEDGER_KEY,
        *_BALANCE_COLUMNS[:2],
        *_COUNT_COLUMNS,
        F.col("balance_gbp").cast(TOTAL_TYPE),
    )
