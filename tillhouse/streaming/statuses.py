"""Current order statuses and overdue alerts, from a stream with duplicate and out-of-order status events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import instant, month_label
from tillhouse.functions.keys import key_date
from tillhouse.incremental.events import EVENT_ORDER, ORDER, key_events
from tillhouse.incremental.statuses import newest_event
from tillhouse.models.orders import (
    ORDER_STATUSES,
    PENDING,
    by_period,
    candidate_partitions,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import labels_of, merge_into
from tillhouse.operators.ordered import (
    agg_following,
    prepare_ordered_groups,
    with_running_aggregates,
)
from tillhouse.operators.scratch import cached, materialize
from tillhouse.sources.tables import Partition
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.repeats import deduplicate_rows
from tillhouse.streaming.sinks import Pace, start, start_upserts

ORDER_STATUS_TABLE = "live.order_status"
ALERTS_TABLE = "live.overdue_pending"
SETTLEMENT_LOG_TABLE = "live.settlement_log"
NOT_YET_DUE_TABLE = "live.pending_not_yet_due"


def maintain_order_status(
    warehouse: Warehouse, raw_df: DataFrame, config: Pace = Pace()
) -> StreamingQuery:
    """Maintain the latest event per order. A late-arriving older event is counted but never replaces it."""
    order_status_df = (
        deduplicate_rows(
            key_events(raw_df).drop("source_transaction_id", "loaded_at"), ["event_id"]
        )
        .groupBy(*ORDER)
        .agg(
            newest_event().alias("newest"),
            F.count("*").alias("event_count"),
            F.min("changed_at").alias("first_changed_at"),
        )
        .select(
            *ORDER,
            "newest.event_id",
            "newest.order_status",
            "newest.new_final_price",
            "newest.changed_at",
            "event_count",
            "first_changed_at",
        )
    )
    return start_upserts(
        order_status_df, warehouse.table(ORDER_STATUS_TABLE), "order_master_id", config
    )


def maintain_overdue_alerts(
    warehouse: Warehouse,
    raw_df: DataFrame,
    config: Pace = Pace(),
    timeout: timedelta = timedelta(hours=48),
) -> StreamingQuery:
    """Maintain an alert for each PENDING event that wasn't settled within ``timeout``.

    Deadlines are compared with the maximum event time seen. Pending and settlement events are logged, and each
    batch re-evaluates the orders it affects and those whose deadline has just passed. An on-time settlement that
    arrives late therefore retracts its alert. The log is partitioned by purchase month, and events not yet due
    are stored separately, so a batch reads only the partitions for those orders.
    """
    log_table = warehouse.table(SETTLEMENT_LOG_TABLE, by_period("key_date", "month"))
    alerts_table = warehouse.table(
        ALERTS_TABLE, Partition("deadline_month", month_label("deadline"))
    )
    not_yet_due_table = warehouse.table(NOT_YET_DUE_TABLE)
    changed_at = F.col("changed_at")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            as_of = batch_df.agg(
                F.greatest(F.max(changed_at), instant(alerts_table.moment("clock")))
            ).first()[0]
            # A replayed batch is logged twice, which is safe because duplicate events count only once.
            logged_df = log_table.add(
                batch_df.filter(F.col("order_status").isin(*ORDER_STATUSES))
            )
        backlog_df = not_yet_due_table.read_or_empty(logged_df.schema)
        is_due = changed_at + F.lit(timeout) < instant(as_of)
        affected_df = logged_df.unionByName(backlog_df.filter(is_due))
        keys_df = affected_df.select(*ORDER).distinct()
        with cached(
            lookup(
                log_table.read(candidate_partitions(log_table, affected_df)),
                keys_df,
                ORDER,
                "semi",
            )
        ) as history_df:
            evaluated_df = materialize(
                _evaluate_pending_events(history_df, as_of, timeout)
            )
        months = labels_of(evaluated_df, alerts_table.partition.label)
        merge_into(
            alerts_table,
            evaluated_df,
            "event_id",
            _merge_alerts,
            within=months,
            clock=as_of,
        )
        pending_df = logged_df.filter(F.col("order_status") == PENDING).unionByName(
            backlog_df
        )
        not_yet_due_table.replace(pending_df.filter(~is_due).distinct())

    events_df = key_events(raw_df, key_date()).select(
        *ORDER, *EVENT_ORDER, "order_status", "key_date"
    )
    return start(events_df, alerts_table, process_batch, config)


def _evaluate_pending_events(
    events_df: DataFrame, as_of: datetime | None, timeout: timedelta
) -> DataFrame:
    """Return the PENDING events whose deadline is before ``as_of``, each with its next settlement time, if any."""
    is_pending = F.col("order_status") == PENDING
    aggregates = {
        "settled_at": agg_following(F.min, F.when(~is_pending, F.col("changed_at")))
    }
    return (
        with_running_aggregates(
            prepare_ordered_groups(events_df, ORDER, EVENT_ORDER),
            ORDER,
            EVENT_ORDER,
            aggregates,
        )
        .filter(is_pending)
        .select(
            "event_id",
            *ORDER,
            F.col("changed_at").alias("pending_at"),
            (F.col("changed_at") + F.lit(timeout)).alias("deadline"),
            "settled_at",
        )
        .filter(F.col("deadline") < instant(as_of))
    )


def _merge_alerts(stored: DataFrame, judged: DataFrame) -> DataFrame:
    is_overdue = F.col("settled_at").isNull() | (
        F.col("settled_at") > F.col("deadline")
    )
    return stored.join(judged.select("event_id"), "event_id", "anti").unionByName(
        judged.filter(is_overdue)
    )
