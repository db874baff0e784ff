"""Incremental jobs that process a directory of input tables over a schedule of runs.

When rerun with the same ``output_dir``, a job skips the runs that it has already completed.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schedule
from tillhouse.currency.rates import null_rate
from tillhouse.functions.dates import loaded_before
from tillhouse.functions.keys import key_date, pack_key
from tillhouse.functions.money import total
from tillhouse.incremental.backfill import backfill, get_staged_table
from tillhouse.incremental.dimension_history import (
    track_product_history,
    track_user_history,
)
from tillhouse.incremental.orders import (
    compute_merge_drift,
    load_orders,
    write_orders_by_month,
)
from tillhouse.incremental.repair import (
    get_early_orders_table,
    build_orders_with_orphans,
    repair_orphans,
)
from tillhouse.models.gathering import cluster_transactions_by_period
from tillhouse.models.orders import by_order_month, get_dimension_keys, read_orders
from tillhouse.models.staging import read_for_merging, read_staged
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.scratch import materialize
from tillhouse.sources.inputs import RATES, STATUS_EVENTS, read_input
from tillhouse.sources.warehouse import Warehouse


def orders_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = schedule.ORDER_LOAD_RUNS,
) -> DataFrame:
    """Build the order fact table with one merge per run. The last run loads all remaining data."""
    warehouse = Warehouse(spark, output_dir)
    staged_df = read_for_merging(spark, data_dir)
    rates_df = read_input(spark, data_dir, RATES)
    for run_time in run_times[:-1]:
        load_orders(warehouse, staged_df, rates_df, run_time, before=run_time)
    return load_orders(warehouse, staged_df, rates_df, run_times[-1])


def merge_drift_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = schedule.ORDER_LOAD_RUNS,
) -> DataFrame:
    """Report per-column drift between the merged orders and a full rebuild, to show when a rebuild is due."""
    merged_df = orders_incremental_load(spark, data_dir, output_dir, run_times)
    return compute_merge_drift(
        merged_df, read_staged(spark, data_dir), read_input(spark, data_dir, RATES)
    )


def orders_partitioned_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = schedule.YEAR_END_RUN,
) -> DataFrame:
    """Write the order fact table partitioned by order month, and summarise each partition."""
    orders_df = read_orders(spark, data_dir, run_time, by_month=True)
    stored_df = write_orders_by_month(
        Warehouse(spark, output_dir), orders_df, gathered=True
    )
    partition_spec = by_order_month()
    return stored_df.groupBy(partition_spec.label.alias(partition_spec.name)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(pack_key("order_master_id")).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        total("final_price_gbp").alias("final_price_gbp"),
    )


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = schedule.BACKFILL_START,
    end: date = schedule.BACKFILL_END,
    first_run: datetime = schedule.THIRD_QUARTER,
    run_time: datetime = schedule.YEAR_END_RUN,
) -> DataFrame:
    """Create the staging table as of ``first_run`` if it doesn't exist, then backfill a range of purchase dates."""
    table = get_staged_table(Warehouse(spark, output_dir))
    if not table.exists():
        table.replace(
            read_staged(spark, data_dir, first_run).filter(loaded_before(first_run))
        )
    return backfill(table, read_staged(spark, data_dir, run_time), start, end)


def scd2_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = schedule.QUARTERLY_RUNS,
) -> DataFrame:
    """Build the SCD Type 2 history of each user's customer segment across runs."""
    return track_user_history(
        Warehouse(spark, output_dir), read_staged(spark, data_dir), run_times
    )


def scd2_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = schedule.QUARTERLY_RUNS,
) -> DataFrame:
    """Build the SCD Type 2 history of each product's category and price level across runs."""
    return track_product_history(
        Warehouse(spark, output_dir), read_staged(spark, data_dir), run_times
    )


def late_dimension_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions_built_at: datetime = schedule.DECEMBER_RUN,
    caught_up_at: datetime = schedule.MID_DECEMBER_RUN,
    run_time: datetime = schedule.YEAR_END_RUN,
) -> DataFrame:
    """Build the fact table against stale dimensions if it doesn't exist, then repair orphans against newer ones.

    The job reads no exchange rates, so GBP amounts are null in this copy of the fact table.
    """
    staged_df = read_staged(spark, data_dir)
    dimension_keys = run_concurrently(
        spark,
        *[
            partial(materialize, get_dimension_keys(staged_df, entity))
            for entity in ("user", "product")
        ]
    )

    def get_dimensions_as_of(built_at: datetime) -> list[DataFrame]:
        return [keys_df.filter(loaded_before(built_at)) for keys_df in dimension_keys]

    table = get_early_orders_table(Warehouse(spark, output_dir))
    if not table.exists():
        transactions_df = materialize(
            cluster_transactions_by_period(read_for_merging(spark, data_dir))
        )
        orders_df = build_orders_with_orphans(
            transactions_df,
            *get_dimensions_as_of(dimensions_built_at),
            null_rate(),
            run_time
        )
        table.gathered().replace(orders_df)
    return repair_orphans(table, *get_dimensions_as_of(caught_up_at))
