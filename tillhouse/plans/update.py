"""Scheduled pipeline that updates the incremental tables up to a given run time."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import loaded_before
from tillhouse.functions.keys import key_date
from tillhouse.incremental.dimension_history import (
    update_segment_history,
    track_product_history,
    get_user_history_table,
)
from tillhouse.incremental.events import append_history, read_events
from tillhouse.incremental.exports import with_first_loads
from tillhouse.incremental.orders import load_orders
from tillhouse.incremental.statuses import track_statuses
from tillhouse.incremental.users import MERGED_USERS_TABLE, refresh_users
from tillhouse.models.staging import stage
from tillhouse.monitoring.incidents import record_anomaly_test
from tillhouse.monitoring.metrics import METRICS_TABLE, profile_loads, log_new_days
from tillhouse.monitoring.monitors import detect_anomalies
from tillhouse.plans.steps import check_steps
from tillhouse.privacy.deletion import delete_merged_users, mask_user_history
from tillhouse.sources.inputs import (
    DELETION_REQUESTS,
    PURCHASES,
    RATES,
    STATUS_EVENTS,
    read_input,
)
from tillhouse.sources.warehouse import Warehouse

STEPS = ("users", "orders", "statuses", "events", "history", "deletions", "metrics")


def update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_time: datetime,
    steps: Collection[str] = STEPS,
) -> Warehouse:
    """Run the selected ``STEPS`` incrementally on data loaded before ``run_time``.

    Each table tracks its own watermark and reads only newer loads, so an interrupted run is safe to retry and
    the next run catches up on a missed one. The history step first updates the user table, from which user
    history is derived. Deletions run after the steps that write user IDs. Rows that were only re-ingested by a
    full refresh are not treated as new.
    """
    check_steps(steps, STEPS)
    warehouse = Warehouse(spark, output_dir)
    staged = stage(
        with_first_loads(warehouse, read_input(spark, data_dir, PURCHASES)),
        run_time,
        extra=[key_date()],
    )
    if "users" in steps:
        refresh_users(warehouse, staged, run_time, before=run_time)
    if "orders" in steps:
        load_orders(
            warehouse,
            staged,
            read_input(spark, data_dir, RATES),
            run_time,
            before=run_time,
        )
    if "statuses" in steps:
        rates = read_input(spark, data_dir, RATES)
        events = read_events(spark, data_dir, key_date())
        track_statuses(warehouse, staged, rates, events, run_time, before=run_time)
    if "events" in steps:
        append_history(
            warehouse, read_input(spark, data_dir, STATUS_EVENTS), before=run_time
        )
    if "history" in steps:
        update_segment_history(
            warehouse,
            refresh_users(warehouse, staged, run_time, before=run_time),
            run_time,
        )
        track_product_history(warehouse, staged, [run_time])
    if "deletions" in steps:
        requests = read_input(spark, data_dir, DELETION_REQUESTS)
        if (users := warehouse.table(MERGED_USERS_TABLE)).exists():
            delete_merged_users(users, requests, run_time)
        if (history := get_user_history_table(warehouse)).exists():
            mask_user_history(history, requests)
    if "metrics" in steps:
        metrics = log_new_days(
            warehouse.table(METRICS_TABLE),
            profile_loads(staged.filter(loaded_before(run_time))),
        )
        completed_day_metrics = metrics.filter(
            F.col("load_day") < F.lit(run_time.date())
        )
        record_anomaly_test(
            warehouse, detect_anomalies(completed_day_metrics), run_time
        )
    return warehouse
