"""Evaluate all monitors at a given run time and log raised and cleared alerts across runs."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import instant, loaded_before, whole_seconds_between
from tillhouse.functions.grading import ERROR, NO_DATA, Thresholds, grade
from tillhouse.monitoring import monitors
from tillhouse.monitoring.metrics import daily_metrics, profile_loads
from tillhouse.monitoring.models import MONITORED_COLUMNS, Outlines
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.scratch import materialize
from tillhouse.operators.versions import runs_due
from tillhouse.quality.runner import CheckRunResult
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ALERT_LOG_TABLE = "monitoring.alert_log"

_ALL_SUBJECTS = "all"
_READING_KEY = ["monitor", "subject"]


def compute_readings_at(
    staged: DataFrame,
    rates: DataFrame,
    run_time: datetime,
    with_anomalies: bool = False,
) -> DataFrame:
    """Return the ``reading`` and ``status`` per ``monitor`` and ``subject``, using data loaded before ``run_time``.

    Daily monitors report on the last complete day. If that day has no loads, its volume is 0 and the other daily
    monitors report no data. ``with_anomalies`` adds the number of daily metrics that violate the three-sigma rule.
    """
    spark = staged.sparkSession
    report_date = run_time.date() - timedelta(days=1)
    staged, is_report_date = staged.filter(loaded_before(run_time)), F.col(
        "load_day"
    ) == F.lit(report_date)
    loads, outlines = run_concurrently(
        spark, lambda: materialize(profile_loads(staged)), lambda: Outlines.of(staged)
    )
    metrics = daily_metrics(loads, through=report_date)

    def to_readings(
        monitor: str,
        df: DataFrame,
        reading_column: str,
        subject: Column = F.lit(_ALL_SUBJECTS),
    ) -> DataFrame:
        values = F.lit(monitor), subject, F.col(reading_column).cast("double"), "status"
        return df.select(*values).toDF(*_READING_KEY, "reading", "status")

    def aggregate_with_status(
        df: DataFrame, value: Column, thresholds: Thresholds
    ) -> DataFrame:
        return df.agg(value.alias("value"), grade(value, thresholds).alias("status"))

    load_age = aggregate_with_status(
        loads,
        whole_seconds_between(F.max("loaded_at"), instant(run_time)),
        monitors.LOAD_AGE_SECONDS,
    )
    order_age = aggregate_with_status(
        loads,
        F.datediff(F.lit(run_time.date()), F.max("newest_order_date")),
        monitors.ORDER_AGE_DAYS,
    )
    drifts = outlines.null_drifts(rates).filter(is_report_date)
    readings = [
        to_readings("load_freshness", load_age, "value"),
        to_readings("order_freshness", order_age, "value"),
        to_readings(
            "volume",
            monitors.check_volume(metrics).filter(is_report_date),
            "relative_change",
        ),
        to_readings(
            "orphan_rate",
            monitors.check_orphan_rate(staged, loads).filter(is_report_date),
            "orphan_rate",
        ),
        to_readings(
            "null_drift", drifts, "drift", F.concat_ws(".", "model", "column_name")
        ),
        to_readings(
            "duplicate_rate",
            outlines.duplicate_rates(),
            "duplicate_rate",
            F.col("model"),
        ),
    ]
    if with_anomalies:
        anomalies = aggregate_with_status(
            monitors.detect_anomalies(metrics).filter(is_report_date),
            F.count_if("is_anomaly"),
            Thresholds(0, 0),
        )
        readings.append(to_readings("anomalous_metrics", anomalies, "value"))

    null_drift_keys = [
        ("null_drift", f"{model}.{column}")
        for model, columns in MONITORED_COLUMNS.items()
        for column in columns
    ]
    expected_keys = literal_frame(
        spark,
        [("volume", _ALL_SUBJECTS), ("orphan_rate", _ALL_SUBJECTS), *null_drift_keys],
        "monitor string, subject string",
    )
    status = F.coalesce(F.max("status"), F.lit(NO_DATA)).alias("status")
    return (
        union_all([*readings, expected_keys])
        .groupBy(_READING_KEY)
        .agg(F.max("reading").alias("reading"), status)
    )


def run_alerts(
    warehouse: Warehouse, staged: DataFrame, rates: DataFrame, run_time: datetime
) -> CheckRunResult:
    """Log the rows of ``compute_readings_at`` with their ``alert`` state. Return them and whether any is an error.

    An error is RAISED when new, ONGOING if the last logged run also had it, and CLEARED once resolved. Nothing is
    appended unless ``run_time`` is later than the last logged run.
    """
    table = warehouse.table(ALERT_LOG_TABLE)
    if runs_due(table, [run_time]):
        readings = compute_readings_at(staged, rates, run_time)
        last_run = table.moment("last_run")
        previous = table.read([last_run.isoformat()]) if last_run else readings.limit(0)
        is_error = F.col("status") == ERROR
        was_error = F.col("was_error")
        alert = (
            F.when(is_error & was_error, "ONGOING")
            .when(is_error, "RAISED")
            .when(was_error, "CLEARED")
        )
        joined = readings.join(
            previous.select(*_READING_KEY, is_error.alias("was_error")),
            _READING_KEY,
            "left",
        )
        entries = joined.select(
            instant(run_time).alias("run_at"), *readings.columns, alert.alias("alert")
        )
        table.append(entries, run_time.isoformat(), last_run=run_time)

    logged_entries = table.read([run_time.isoformat()])
    if error_count := logged_entries.filter(F.col("status") == ERROR).count():
        log.error(
            "the monitors' run of %s failed with %d errors", run_time, error_count
        )
    return CheckRunResult(logged_entries, error_count > 0)
