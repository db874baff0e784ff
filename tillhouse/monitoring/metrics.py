"""Metrics shared by the monitors. Staging is scanned once and aggregated to one row per load."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import start_of_day
from tillhouse.incremental.loads import starts_over
from tillhouse.sources.inputs import REPLACEMENT, get_replacement_id
from tillhouse.sources.tables import Table

METRICS_TABLE = "monitoring.daily_metrics"

# Maps each daily null-rate metric to the staged column it monitors.
NULL_METRICS = {
    "null_date_pct": "purchase_date",
    "null_payment_pct": "payment_method",
    "null_discount_pct": "discount_percentage",
}


def profile_loads(staged: DataFrame) -> DataFrame:
    """Aggregate to one row per load. ``newest_order_date`` ignores dates after the load day as data entry errors."""
    load_day = F.col("loaded_at").cast("date")
    purchase_date = F.col("purchase_date")
    return (
        staged.groupBy("loaded_at")
        .agg(
            F.count("*").alias("rows"),
            F.max(F.when(purchase_date <= load_day, purchase_date)).alias(
                "newest_order_date"
            ),
            *[
                F.count_if(F.col(name).isNull()).alias(f"no_{name}")
                for name in NULL_METRICS.values()
            ],
        )
        .withColumn("load_day", load_day)
    )


def _aggregate_by_load_day(loads: DataFrame) -> DataFrame:
    row_count = F.sum("rows")
    return loads.groupBy("load_day").agg(
        row_count.alias("row_count"),
        F.count("*").alias("load_count"),
        *[
            (100 * F.sum(f"no_{name}") / row_count).alias(metric)
            for metric, name in NULL_METRICS.items()
        ],
        F.max("loaded_at").alias("newest_loaded_at"),
    )


def _fill_missing_days(metrics: DataFrame, through: date | None = None) -> DataFrame:
    """Fill date gaps with zero counts and a forward-filled ``newest_loaded_at``.

    The window is unpartitioned, but holds at most one row per calendar day.
    """
    day_before_next = F.date_sub(F.lead("load_day").over(Window.orderBy("load_day")), 1)
    date_ranges = metrics.withColumn(
        "until",
        F.coalesce(
            day_before_next, F.greatest("load_day", F.lit(through).cast("date"))
        ),
    )
    has_loads = F.col("day") == F.col("load_day")
    return date_ranges.withColumn(
        "day", F.explode(F.sequence("load_day", "until"))
    ).select(
        F.col("day").alias("load_day"),
        *[
            F.when(has_loads, F.col(name)).otherwise(0).alias(name)
            for name in ("row_count", "load_count")
        ],
        *[F.when(has_loads, F.col(name)).alias(name) for name in NULL_METRICS],
        "newest_loaded_at",
    )


def daily_metrics(loads: DataFrame, through: date | None = None) -> DataFrame:
    """Return daily row counts, load counts and null percentages from first to last load, or to ``through`` if later."""
    return _fill_missing_days(_aggregate_by_load_day(loads), through)


def log_days(
    table: Table, loads: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Overwrite the daily metrics from ``start`` (inclusive) to ``end`` (exclusive) and return the full table.

    Days without loads are recomputed, so an outage that spans two runs leaves no gap.
    """

    def in_date_range(column: str) -> Column:
        after_start = F.col(column) >= start_of_day(start) if start else F.lit(True)
        return after_start & (F.col(column) < start_of_day(end)) if end else after_start

    metrics = _aggregate_by_load_day(loads.filter(in_date_range("loaded_at")))
    if not starts_over(table, loads):
        metrics = (
            table.read()
            .filter((F.col("row_count") > 0) & ~in_date_range("newest_loaded_at"))
            .unionByName(metrics)
        )
    return table.replace(
        _fill_missing_days(metrics), **{REPLACEMENT: get_replacement_id(loads)}
    )


def log_new_days(table: Table, loads: DataFrame) -> DataFrame:
    """Log metrics incrementally, reprocessing the last stored day because it may have been incomplete."""
    last_day = (
        None
        if starts_over(table, loads)
        else table.read().agg(F.max("load_day")).first()[0]
    )
    return log_days(table, loads, start=last_day)
