"""Entry points that run the monitors on a directory of input tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.staging import read_staged, read_transactions
from tillhouse.monitoring import monitors
from tillhouse.monitoring.alerts import compute_readings_at, run_alerts
from tillhouse.monitoring.clipping import clip_prices
from tillhouse.monitoring.incidents import (
    INCIDENTS_TABLE,
    SIGMA,
    find_incidents,
    record_anomaly_test,
    run_monitors,
)
from tillhouse.monitoring.lateness import arrival_delays
from tillhouse.monitoring.metrics import (
    METRICS_TABLE,
    daily_metrics,
    profile_loads,
    log_days,
)
from tillhouse.monitoring.models import Outlines
from tillhouse.operators.frames import union_all
from tillhouse.schedule import ALERT_RUNS, DECEMBER_RUN, YEAR_END_RUN, YEAR_START
from tillhouse.sources.inputs import RATES, read_input
from tillhouse.sources.warehouse import Warehouse

FIRST_CHECK = YEAR_START + timedelta(hours=1)


def freshness_check(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = FIRST_CHECK,
    last_check: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Check load freshness and order freshness every hour, on the hour."""
    return monitors.check_freshness(
        profile_loads(read_staged(spark, data_dir)), first_check, last_check
    )


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's staged row count with the mean of the preceding seven days."""
    return monitors.check_volume(
        daily_metrics(profile_loads(read_staged(spark, data_dir)))
    )


def orphan_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fraction of orders whose user was missing from that evening's dimension rebuild."""
    staged = read_staged(spark, data_dir)
    return monitors.check_orphan_rate(staged, profile_loads(staged))


def null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day changes in the null rate of the master tables' critical columns."""
    return Outlines.of(read_staged(spark, data_dir)).null_drifts(
        read_input(spark, data_dir, RATES)
    )


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of duplicate natural keys in staging and in each master table."""
    return Outlines.of(read_staged(spark, data_dir)).duplicate_rates()


def anomaly_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: date = DECEMBER_RUN.date(),
) -> DataFrame:
    """Log metrics for the days before ``first_run``, then for the remaining days, and return the metrics table."""
    table = Warehouse(spark, output_dir).table(METRICS_TABLE)
    loads = profile_loads(read_staged(spark, data_dir))
    log_days(table, loads, end=first_run)
    return log_days(table, loads, start=first_run)


def sigma_anomaly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Compare daily metrics with a rolling baseline. An anomaly on the latest day is recorded as a failed test."""
    warehouse = Warehouse(spark, output_dir)
    deviations = monitors.detect_anomalies(
        daily_metrics(profile_loads(read_staged(spark, data_dir)))
    )
    stored = warehouse.table(f"monitoring.{SIGMA}").replace(deviations)
    record_anomaly_test(warehouse, stored, run_time)
    return stored


def monitoring_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_check: datetime = FIRST_CHECK,
    last_check: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Store and return the incidents of all load monitors, for dashboards and alerts."""
    incidents = find_incidents(
        run_monitors(read_staged(spark, data_dir), first_check, last_check)
    )
    return Warehouse(spark, output_dir).table(INCIDENTS_TABLE).replace(incidents)


def monitor_status(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Return every monitor's reading at ``run_time``, so a scheduler can decide whether to alert or block a build."""
    return compute_readings_at(
        read_staged(spark, data_dir),
        read_input(spark, data_dir, RATES),
        run_time,
        with_anomalies=True,
    )


def scheduled_alert_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = ALERT_RUNS,
) -> DataFrame:
    """Run all monitors at each run time and return the resulting alert log."""
    warehouse = Warehouse(spark, output_dir)
    staged = read_staged(spark, data_dir)
    rates = read_input(spark, data_dir, RATES)
    return union_all(
        run_alerts(warehouse, staged, rates, run_time).results
        for run_time in sorted(set(run_times))
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays per order month, for sizing merge and backfill windows."""
    return arrival_delays(read_transactions(spark, data_dir))


def price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose list price is an outlier for the product, suggesting a data entry error."""
    return clip_prices(read_transactions(spark, data_dir))
