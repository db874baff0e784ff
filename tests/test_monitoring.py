"""Tests for the monitors at their threshold boundaries."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from tests.support import RUN_TIME, frame, staged, values
from tillhouse.monitoring import incidents, metrics, monitors
from tillhouse.monitoring.alerts import compute_readings_at
from tillhouse.monitoring.clipping import clip_prices
from tillhouse.operators.frames import literal_frame
from tillhouse.sources.inputs import RATES

START = datetime(2024, 3, 1, 12)


def make_load_profile(spark, rows_per_day):
    rows = [
        {"loaded_at": START + timedelta(days=day)}
        for day, count in enumerate(rows_per_day)
        for _ in range(count)
    ]
    return metrics.profile_loads(staged(spark, *rows))


def test_freshness_warns_after_two_hours_and_ignores_future_orders(spark):
    rows = [
        {"loaded_at": START, "purchase_date": day}
        for day in ("28-02-2024", "01-01-2042")
    ]
    time_range = START - timedelta(hours=1), START + timedelta(hours=12)
    checks_df = monitors.check_freshness(
        metrics.profile_loads(staged(spark, *rows)), *time_range
    )
    _, load_status, order_status = zip(
        *values(checks_df, "check_time", "load_status", "order_date_status")
    )
    assert load_status == ("error", *["pass"] * 3, *["warn"] * 4, *["error"] * 6)
    assert order_status == ("error", *["warn"] * 12, "error")


@pytest.mark.parametrize(
    "last_day, status", [(13, "pass"), (14, "warn"), (5, "warn"), (4, "error")]
)
def test_volume_is_compared_with_trailing_seven_day_baseline(spark, last_day, status):
    readings_df = monitors.check_volume(
        metrics.daily_metrics(
            make_load_profile(spark, [20, 0, 10, 10, 10, 10, 10, last_day])
        )
    )
    assert [
        row[1:] for row in values(readings_df, "load_day", "baseline", "status")
    ] == [
        *[(None, "no_baseline")] * 7,
        (10, status),
    ]


def test_orphan_rate_counts_rows_of_users_first_seen_after_rebuild(spark):
    loads = {
        "early": ["01 18:59", "01 23:00"],
        "late": ["01 19:00", "01 20:00", "02 20:00"],
    }
    staged_df = staged(
        spark,
        *[
            {"user_id": user, "loaded_at": f"2024-03-{ts}"}
            for user in loads
            for ts in loads[user]
        ],
    )
    assert values(
        monitors.check_orphan_rate(staged_df, metrics.profile_loads(staged_df))
    ) == [
        (date(2024, 3, 1), 4, 2, 0.5, "error"),
        (date(2024, 3, 2), 1, 0, 0, "pass"),
    ]


def test_current_status_uses_latest_check_and_last_complete_day(spark):
    staged_df = staged(
        spark, {"loaded_at": "2024-03-15 20:00"}, {"loaded_at": "2024-03-16"}
    )
    now = datetime(2024, 3, 16, 3)
    readings_df = compute_readings_at(
        staged_df, frame(spark, RATES, {}), now, with_anomalies=True
    )
    assert values(
        readings_df.filter("subject = 'all'"), "monitor", "reading", "status"
    ) == [
        ("anomalous_metrics", 0, "pass"),
        ("load_freshness", 3 * 3600, "warn"),
        ("order_freshness", 1, "pass"),
        ("orphan_rate", 1, "error"),
        ("volume", None, "no_baseline"),
    ]


def test_null_rate_drift_of_exactly_one_percentage_point_passes(spark):
    null_counts = {1: 6, 2: 7, 9: 2, 10: 8}
    rows = [
        (datetime(2024, 3, day), None if n < count else "")
        for day, count in null_counts.items()
        for n in range(100)
    ]
    drift_df = monitors.check_null_rate_drift(
        "model", literal_frame(spark, rows, "at timestamp_ntz, x string"), "at", ["x"]
    )
    assert [status for _, status in values(drift_df, "load_day", "status")] == [
        "no_baseline",
        "pass",
        "warn",
        "error",
    ]


def test_metrics_log_overwrites_last_logged_day_and_fills_gaps(spark, warehouse):
    table = warehouse.table(metrics.METRICS_TABLE)
    metrics.log_new_days(table, make_load_profile(spark, [1, 1]))
    logged_df = metrics.log_new_days(table, make_load_profile(spark, [9, 2, 0, 3]))
    assert [
        row[1:]
        for row in values(
            logged_df, "load_day", "row_count", "null_date_pct", "newest_loaded_at"
        )
    ] == [
        (1, 0, START),
        (2, 0, START + timedelta(days=1)),
        (0, None, START + timedelta(days=1)),
        (3, 0, START + timedelta(days=3)),
    ]


@pytest.mark.parametrize(
    "rows_per_day, failed",
    [([5] * 7 + [6], True), ([5] * 7 + [6, 5], False), ([5, 99], False)],
)
def test_anomaly_check_fails_only_for_latest_day(
    spark, warehouse, rows_per_day, failed
):
    deviations_df = monitors.detect_anomalies(
        metrics.daily_metrics(make_load_profile(spark, rows_per_day))
    )
    assert (
        incidents.record_anomaly_test(warehouse, deviations_df, RUN_TIME).failed
        == failed
    )


def clip_by_brute_force(prices):
    """Apply iterative 3-sigma clipping and return each outlier's removal iteration and the remaining prices."""
    outlier_iterations, inliers, iteration = (
        {},
        [Fraction(price) for price in prices],
        0,
    )
    while len(inliers) > 1:
        mean, iteration = sum(inliers) / len(inliers), iteration + 1
        variance = sum((price - mean) ** 2 for price in inliers) / (len(inliers) - 1)
        outliers = {price for price in inliers if (price - mean) ** 2 > 9 * variance}
        if not outliers:
            break
        outlier_iterations |= dict.fromkeys(outliers, iteration)
        inliers = [price for price in inliers if price not in outliers]
    return outlier_iterations, inliers


@pytest.mark.parametrize("tail", [2, 500])
def test_sigma_clipping_matches_brute_force_for_any_tail_size(spark, tail):
    rng = Random(5)
    cents = {
        "masked": [1000 + n for n in range(40)]
        + [10**power for power in range(4, 10)]
        + [-(10**6)],
        "heavy tailed": [int(100 * rng.paretovariate(1.5)) for _ in range(300)],
        "exactly three sigmas": [0] * 17 + [3, -3],
        "just beyond": [0] * 18 + [3, -3],
        "huge": [10**18 - 1] * 20 + [10**18 - 2],
        "constant": [500] * 30,
        "single": [1],
    }
    prices = {
        product: [Decimal(amount).scaleb(-2) for amount in amounts]
        for product, amounts in cents.items()
    }
    rows = [
        (f"{product} {n}", product, price)
        for product in prices
        for n, price in enumerate(prices[product])
    ]
    sales_df = literal_frame(
        spark, rows, "transaction_id string, product_id string, price decimal(18,2)"
    )
    actual = defaultdict(list)
    for _, product, *result in values(clip_prices(sales_df, tail)):
        actual[product].append(tuple(result))

    assert actual.keys() == {"masked", "heavy tailed", "just beyond", "huge"}
    for product, product_prices in prices.items():
        outlier_iterations, inliers = clip_by_brute_force(product_prices)
        inlier_stats = (len(inliers), float(sum(inliers) / len(inliers)))
        expected = [
            (price, outlier_iterations[price], *inlier_stats)
            for price in product_prices
            if price in outlier_iterations
        ]
        assert sorted(actual[product]) == sorted(expected)
