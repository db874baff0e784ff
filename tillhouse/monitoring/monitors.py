"""Data quality monitors. Window functions run on hourly or daily aggregates, so the date range bounds their input."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import start_of_hour, instant, whole_seconds_between
from tillhouse.functions.grading import NO_BASELINE, Thresholds, grade
from tillhouse.monitoring.metrics import NULL_METRICS
from tillhouse.operators.frames import union_all

# Warning and error thresholds for each monitor.
LOAD_AGE_SECONDS = Thresholds(warn=2 * 3600, error=6 * 3600)
ORDER_AGE_DAYS = Thresholds(warn=1, error=2)
VOLUME_CHANGE = Thresholds(warn=Fraction("0.3"), error=Fraction("0.5"))
ORPHAN_SHARE = Thresholds(warn=Fraction("0.05"), error=Fraction("0.10"))
NULL_RATE_CHANGE = Thresholds(warn=Fraction("0.01"), error=Fraction("0.05"))
DUPLICATE_KEY_SHARE = Thresholds(warn=0, error=0)

# Floating-point error in a constant baseline must not count as a deviation.
_EPSILON = 1e-9


def check_freshness(
    loads: DataFrame, first_check: datetime, last_check: datetime
) -> DataFrame:
    """Return the age of the latest load and the latest order at each hourly check. Checks run on the hour."""
    hour = timedelta(hours=1)
    check_time = F.col("check_time")
    checks = loads.sparkSession.range(
        (last_check - first_check) // hour + 1, numPartitions=1
    ).select((instant(first_check) + F.col("id") * F.lit(hour)).alias("check_time"))
    next_full_hour = start_of_hour(
        F.col("loaded_at") + F.lit(hour - timedelta.resolution)
    )
    hourly_loads = loads.withColumn(
        "check_time", F.greatest(next_full_hour, instant(first_check))
    )
    cumulative_window = Window.orderBy(check_time).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_per_check = (
        union_all([checks, hourly_loads.filter(check_time <= instant(last_check))])
        .groupBy(check_time)
        .agg(
            F.max(F.max("loaded_at")).over(cumulative_window).alias("newest_loaded_at"),
            F.max(F.max("newest_order_date"))
            .over(cumulative_window)
            .alias("newest_order_date"),
        )
    )
    load_age = whole_seconds_between("newest_loaded_at", check_time)
    order_age = F.datediff(check_time.cast("date"), "newest_order_date")
    return latest_per_check.select(
        check_time,
        "newest_loaded_at",
        load_age.alias("load_age_seconds"),
        grade(load_age, LOAD_AGE_SECONDS).alias("load_status"),
        "newest_order_date",
        order_age.alias("order_age_days"),
        grade(order_age, ORDER_AGE_DAYS).alias("order_date_status"),
    )


def check_volume(metrics: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each day's row count with the mean of the preceding ``baseline_days`` days."""
    baseline_window = Window.orderBy("load_day").rowsBetween(-baseline_days, -1)
    has_full_baseline = F.count("*").over(baseline_window) == baseline_days
    baseline_total = F.nullifzero("earlier_rows")
    scaled_change = F.col("row_count") * baseline_days - baseline_total
    return metrics.withColumn(
        "earlier_rows",
        F.when(has_full_baseline, F.sum("row_count").over(baseline_window)),
    ).select(
        "load_day",
        "row_count",
        (F.col("earlier_rows") / baseline_days).alias("baseline"),
        (scaled_change / baseline_total).alias("relative_change"),
        grade(
            F.abs(scaled_change), VOLUME_CHANGE, per=baseline_total, missing=NO_BASELINE
        ).alias("status"),
    )


def check_orphan_rate(
    staged: DataFrame, loads: DataFrame, rebuild_hour: int = 19
) -> DataFrame:
    """Return the daily fraction of lines whose user is missing from a dimension rebuilt daily at ``rebuild_hour``.

    Lines are orphaned if they were loaded on the user's first day and that user's first load came after the
    rebuild, so no join to the user dimension is needed.
    """
    load_day = F.col("loaded_at").cast("date")
    first_loaded_at = F.col("first_loaded_at")
    orphans_per_user = (
        staged.groupBy("user_id", load_day)
        .agg(F.count("*").alias("rows"), F.min("loaded_at").alias("first_loaded_at"))
        .groupBy("user_id")
        .agg(
            F.min_by("rows", first_loaded_at).alias("orphans"),
            F.min(first_loaded_at).alias("first_loaded_at"),
        )
        .filter(F.hour(first_loaded_at) >= rebuild_hour)
        .select(first_loaded_at.cast("date").alias("load_day"), "orphans")
    )
    row_count = F.sum("rows")
    orphan_count = F.zeroifnull(F.sum("orphans"))
    return (
        union_all([loads, orphans_per_user])
        .groupBy("load_day")
        .agg(
            row_count.alias("order_rows"),
            orphan_count.alias("orphan_rows"),
            (orphan_count / row_count).alias("orphan_rate"),
            grade(orphan_count, ORPHAN_SHARE, per=row_count).alias("status"),
        )
    )


def check_null_rate_drift(
    model: str, df: DataFrame, loaded_at_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return the null rate per column and load day, and its change since the previous day with data."""
    daily_counts = (
        df.groupBy(F.col(loaded_at_column).cast("date").alias("load_day"))
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        .unpivot(["load_day", "row_count"], list(columns), "column_name", "nulls")
    )
    column_window = Window.partitionBy("column_name").orderBy("load_day")
    previous = F.col("before")
    null_rate = F.col("nulls") / F.col("row_count")
    # Cast to decimal because the product of two daily counts can overflow a bigint.
    count, previous_count = (
        n.cast("decimal(16,0)") for n in (F.col("row_count"), previous.row_count)
    )
    scaled_change = F.abs(F.col("nulls") * previous_count - previous.nulls * count)
    return daily_counts.withColumn(
        "before", F.lag(F.struct("nulls", "row_count")).over(column_window)
    ).select(
        F.lit(model).alias("model"),
        "column_name",
        "load_day",
        "row_count",
        null_rate.alias("null_rate"),
        (null_rate - previous.nulls / previous.row_count).alias("drift"),
        grade(
            scaled_change,
            NULL_RATE_CHANGE,
            per=count * previous_count,
            missing=NO_BASELINE,
        ).alias("status"),
    )


def check_duplicate_keys(model: str, df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the duplicate rate of a model's natural key."""
    row_count = F.count("*")
    distinct_count = F.count_distinct(key)
    return df.agg(
        F.lit(model).alias("model"),
        F.lit(key).alias("key_column"),
        row_count.alias("row_count"),
        distinct_count.alias("distinct_keys"),
        F.zeroifnull(F.try_divide(row_count - distinct_count, row_count)).alias(
            "duplicate_rate"
        ),
        grade(row_count - distinct_count, DUPLICATE_KEY_SHARE).alias("status"),
    )


def detect_anomalies(
    metrics: DataFrame,
    baseline_days: int = 28,
    min_baseline_days: int = 7,
    sigmas: int = 3,
) -> DataFrame:
    """Flag daily metrics that are more than ``sigmas`` standard deviations from the mean of the preceding days."""
    metric_names = ["row_count", *NULL_METRICS]
    value = F.col("metric_value")
    baseline_window = (
        Window.partitionBy("metric")
        .orderBy(F.unix_date("load_day"))
        .rangeBetween(-baseline_days, -1)
    )
    has_baseline = F.count(value).over(baseline_window) >= min_baseline_days
    is_anomaly = (
        F.abs(value - F.col("baseline_mean"))
        > sigmas * F.col("baseline_stddev") + _EPSILON
    )
    return (
        metrics.unpivot("load_day", metric_names, "metric", "metric_value")
        .filter(value.isNotNull())
        .select(
            "*",
            F.count(value).over(baseline_window).cast("int").alias("baseline_days"),
            F.when(has_baseline, F.avg(value).over(baseline_window)).alias(
                "baseline_mean"
            ),
            F.when(has_baseline, F.stddev_samp(value).over(baseline_window)).alias(
                "baseline_stddev"
            ),
        )
        .withColumn("is_anomaly", F.coalesce(is_anomaly, F.lit(False)))
    )


def filter_latest_day(df: DataFrame) -> DataFrame:
    return df.filter(F.col("load_day") == df.agg(F.max("load_day")).scalar())
