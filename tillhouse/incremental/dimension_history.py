"""Slowly changing dimension (SCD) Type 2 history for users and products.

Each run covers all rows loaded before it. Catching up on several runs still reads the rows only once: they are
aggregated into deltas per dimension member and earliest covering run, and each snapshot sums the deltas so far.
"""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import instant, loaded_before
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import fit, rounded_quotient, total
from tillhouse.incremental.loads import pending_loads
from tillhouse.models.users import customer_segment
from tillhouse.operators.frames import union_all
from tillhouse.operators.scratch import materialize
from tillhouse.operators.versions import apply_snapshot, by_closing_run, runs_due
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

PRODUCT_SALES_TABLE = "history.product_sales"


def get_user_history_table(warehouse: Warehouse) -> Table:
    return warehouse.table("history.users", by_closing_run())


def get_product_history_table(warehouse: Warehouse) -> Table:
    return warehouse.table("history.products", by_closing_run())


def _with_first_run(staged_df: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Keep rows loaded before the last run and add ``run``, the first run time after each row was loaded."""
    first_run = F.coalesce(
        *[
            F.when(loaded_before(run_time), instant(run_time))
            for run_time in sorted(run_times)
        ]
    )
    return staged_df.filter(loaded_before(max(run_times))).withColumn("run", first_run)


def _compute_user_deltas(line_items_df: DataFrame) -> DataFrame:
    """Compute ``orders`` and ``value`` deltas per user and run. A duplicate line item adds value but no order."""
    transactions_df = line_items_df.groupBy("user_id", "transaction_id").agg(
        F.min("run").alias("run")
    )
    deltas_df = transactions_df.select(
        "user_id", "run", F.lit(1).alias("orders")
    ).unionByName(
        line_items_df.select("user_id", "run", "final_price"), allowMissingColumns=True
    )
    return deltas_df.groupBy(F.col("user_id").alias("source_user_id"), "run").agg(
        F.count("orders").alias("orders"), total("final_price").alias("value")
    )


def _build_user_snapshot(deltas_df: DataFrame) -> DataFrame:
    total_orders = F.sum("orders")
    users_df = deltas_df.groupBy("source_user_id").agg(
        customer_segment(total_orders).alias("customer_segment"),
        total_orders.alias("total_orders"),
        fit(F.sum("value")).alias("lifetime_value"),
    )
    return users_df.select(surrogate_key("source_user_id").alias("user_master_id"), "*")


def _compute_product_deltas(
    new_rows_df: DataFrame,
    prior_sales_dfs: list[DataFrame],
    run_times: Sequence[datetime],
) -> DataFrame:
    """Compute deltas of the ``sales`` count and summed ``prices`` per product, category and run."""
    sales_df = new_rows_df.select(
        F.col("product_id").alias("source_product_id"),
        "category",
        F.lit(1).alias("sales"),
        F.col("price").alias("prices"),
        "loaded_at",
    )
    return (
        _with_first_run(union_all([sales_df, *prior_sales_dfs]), run_times)
        .groupBy("source_product_id", "category", "run")
        .agg(
            F.sum("sales").alias("sales"),
            total("prices").alias("prices"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )


def _build_product_snapshot(deltas_df: DataFrame) -> DataFrame:
    load_age = instant(datetime.max) - F.col("loaded_at")
    products_df = deltas_df.groupBy("source_product_id").agg(
        F.min(F.struct(load_age, "category"))["category"].alias("category"),
        rounded_quotient(F.sum("prices"), F.sum("sales")).alias("avg_price"),
    )
    return products_df.select(
        surrogate_key("source_product_id").alias("product_master_id"), "*"
    )


def update_segment_history(
    warehouse: Warehouse, users_df: DataFrame, run_time: datetime
) -> None:
    """Insert an SCD2 version for each user who is new or whose segment has changed."""
    apply_snapshot(
        get_user_history_table(warehouse),
        users_df.select(
            "user_master_id",
            "source_user_id",
            "customer_segment",
            "total_orders",
            "lifetime_value",
        ),
        "user_master_id",
        lambda old, new: old.customer_segment != new.customer_segment,
        run_time,
    )


def track_user_history(
    warehouse: Warehouse, staged_df: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Apply ``update_segment_history`` to the user snapshot as of each pending run and return the history."""
    history_table = get_user_history_table(warehouse)
    if pending_runs := runs_due(history_table, run_times):
        deltas_df = materialize(
            _compute_user_deltas(_with_first_run(staged_df, pending_runs))
        )
        for run_time in pending_runs:
            update_segment_history(
                warehouse,
                _build_user_snapshot(
                    deltas_df.filter(F.col("run") <= instant(run_time))
                ),
                run_time,
            )
    return history_table.read()


def track_product_history(
    warehouse: Warehouse,
    staged_df: DataFrame,
    run_times: Sequence[datetime],
    price_tolerance: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Insert SCD2 versions for new, recategorised or repriced products at each pending run and return the history.

    A product's category comes from its most recently loaded row. Its average price is compared with the current
    version's, not the previous run's, so gradual drift creates a version once the cumulative relative change
    exceeds ``price_tolerance``. The totals behind the average are persisted alongside the history, so later
    calls read only new loads.
    """

    def has_changed(old: Column, new: Column) -> Column:
        scaled_diff = F.abs(new.avg_price - old.avg_price) * price_tolerance.denominator
        return (old.category != new.category) | (
            scaled_diff > F.abs(old.avg_price) * price_tolerance.numerator
        )

    history_table = get_product_history_table(warehouse)
    sales_table = warehouse.table(PRODUCT_SALES_TABLE)
    if pending_runs := runs_due(history_table, run_times):
        load_window = pending_loads(sales_table, staged_df, before=pending_runs[-1])
        prior_sales_dfs = [] if load_window.is_first else [sales_table.read()]
        deltas_df = materialize(
            _compute_product_deltas(
                staged_df.filter(load_window.holds()), prior_sales_dfs, pending_runs
            )
        )
        for run_time in pending_runs:
            snapshot_df = _build_product_snapshot(
                deltas_df.filter(F.col("run") <= instant(run_time))
            )
            apply_snapshot(
                history_table, snapshot_df, "product_master_id", has_changed, run_time
            )
        # Write the totals last so that they are never ahead of the history.
        sales_table.replace(deltas_df.drop("run"), **load_window.mark)
    return history_table.read()


def derive_segment_periods(
    staged_df: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Derive the segments and validity periods ``track_user_history`` would store, without a history table.

    Consecutive periods with the same segment are not merged. Each user has at most one period per run.
    """
    user_window = Window.partitionBy("user_id").orderBy("run")
    return (
        _with_first_run(staged_df, run_times)
        .groupBy("user_id", "transaction_id")
        .agg(F.min("run").alias("run"))
        .groupBy("user_id", "run")
        .count()
        .select(
            F.col("user_id").alias("source_user_id"),
            customer_segment(F.sum("count").over(user_window)).alias(
                "customer_segment"
            ),
            F.col("run").alias("dbt_valid_from"),
            F.lead("run").over(user_window).alias("dbt_valid_to"),
        )
    )
