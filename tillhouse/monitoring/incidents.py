"""Run the load monitors and group consecutive error days into incidents."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.grading import ERROR
from tillhouse.monitoring import monitors
from tillhouse.monitoring.metrics import daily_metrics, profile_loads
from tillhouse.operators.frames import union_all
from tillhouse.operators.scratch import materialize
from tillhouse.quality.checks import Condition
from tillhouse.quality.runner import CheckRunResult, record_results, run_checks
from tillhouse.sources.warehouse import Warehouse

INCIDENTS_TABLE = "monitoring.incidents"
ANOMALY_TEST_TABLE = "monitoring.anomaly_test"

FRESHNESS = "freshness_check"
VOLUME = "volume_anomaly"
ORPHANS = "orphan_rate"
SIGMA = "sigma_anomaly"


def run_monitors(
    staged: DataFrame, first_check: datetime, last_check: datetime
) -> dict[str, DataFrame]:
    """Return the readings of the four load monitors, keyed by monitor name."""
    loads = materialize(profile_loads(staged))
    metrics = daily_metrics(loads)
    return {
        FRESHNESS: monitors.check_freshness(loads, first_check, last_check),
        VOLUME: monitors.check_volume(metrics),
        ORPHANS: monitors.check_orphan_rate(staged, loads),
        SIGMA: monitors.detect_anomalies(metrics),
    }


def find_incidents(readings: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per monitor and sequence of consecutive error days. Warnings do not open incidents."""
    is_stale = (F.col("load_status") == ERROR) | (F.col("order_date_status") == ERROR)
    breaches = {
        FRESHNESS: readings[FRESHNESS]
        .filter(is_stale)
        .withColumn("load_day", F.col("check_time").cast("date")),
        VOLUME: readings[VOLUME].filter(F.col("status") == ERROR),
        ORPHANS: readings[ORPHANS].filter(F.col("status") == ERROR),
        SIGMA: readings[SIGMA].filter("is_anomaly"),
    }
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = F.date_sub(
        "load_day",
        F.row_number().over(Window.partitionBy("monitor").orderBy("load_day")),
    )
    return (
        union_all(
            df.select(F.lit(name).alias("monitor"), "load_day")
            for name, df in breaches.items()
        )
        .groupBy("monitor", "load_day")
        .count()
        .withColumn("streak", streak_key)
        .groupBy("monitor", "streak")
        .agg(
            F.min("load_day").alias("first_day"),
            F.max("load_day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.sum("count").alias("breaches"),
        )
        .drop("streak")
    )


def record_anomaly_test(
    warehouse: Warehouse, deviations: DataFrame, run_time: datetime
) -> CheckRunResult:
    """Record a data test that fails if any metric is anomalous on the latest day."""
    check = Condition("is_anomaly", "NOT is_anomaly", name="no_anomaly_on_last_day")
    results = run_checks(
        {SIGMA: monitors.filter_latest_day(deviations)}, {SIGMA: [check]}
    )
    return record_results(warehouse.table(ANOMALY_TEST_TABLE), results, run_time)
