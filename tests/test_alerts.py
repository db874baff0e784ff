"""Tests for monitor statuses at a given run time and for the alert log. All loads are synthetic."""

from datetime import datetime

import pytest

from tests.support import values, write_inputs
from tillhouse import cli
from tillhouse.monitoring.alerts import ALERT_LOG_TABLE
from tillhouse.monitoring.queries import monitor_status


@pytest.fixture
def data_dir(tmp_path):
    """Write one purchase per day until 10 March, followed by an outage until loads resume on the 15th."""
    days = [*range(1, 11), 15, 20]
    rows = [
        {"purchase_date": f"{day:02d}-03-2024", "loaded_at": f"2024-03-{day:02d} 23:00"}
        for day in days
    ]
    return write_inputs(
        tmp_path / "data", raw_ecommerce_data=[*rows, rows[-1]], exchange_rates=[{}]
    )


def test_outage_reports_error_regardless_of_later_loads(spark, data_dir):
    status_df = monitor_status(spark, data_dir, datetime(2024, 3, 14, 0, 30))
    assert set(values(status_df, "monitor", "reading", "status")) == {
        ("load_freshness", 73.5 * 3600, "error"),
        ("order_freshness", 4, "error"),
        ("volume", -1, "error"),
        ("orphan_rate", None, "no_data"),
        ("null_drift", None, "no_data"),
        ("duplicate_rate", 0, "pass"),
        ("anomalous_metrics", 0, "pass"),
    }


def test_raised_ongoing_and_cleared_alerts_are_logged_idempotently(warehouse, data_dir):
    command = ["alerts", data_dir, warehouse.root, "--run-time"]
    exit_codes = [
        cli.main([*command, f"2024-03-{day}"]) for day in (11, 14, 16, 16, 11)
    ]
    assert exit_codes == [cli.OK, *[cli.TESTS_FAILED] * 3, cli.OK]
    log_df = warehouse.table(ALERT_LOG_TABLE).read()
    assert log_df.count() == 3 * 14
    alerts = values(log_df.dropna(subset="alert"), "run_at", "monitor", "alert")
    assert [(run_at.day, *alert) for run_at, *alert in alerts] == [
        (14, "load_freshness", "RAISED"),
        (14, "order_freshness", "RAISED"),
        (14, "volume", "RAISED"),
        (16, "load_freshness", "CLEARED"),
        (16, "order_freshness", "CLEARED"),
        (16, "volume", "ONGOING"),
    ]


def test_standalone_monitor_fails_on_error_status(data_dir):
    assert [
        cli.main(["run", job, data_dir]) for job in ("null_drift", "duplicate_rate")
    ] == [cli.OK, cli.TESTS_FAILED]
