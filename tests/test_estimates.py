"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import get_sample_data_dir, values
from tillhouse.marts import estimates, queries
from tillhouse.models.staging import read_staged


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs):
    return (
        get_sample_data_dir("sf0.01")
        if request.param == "sample"
        else data_dirs[request.param]
    )


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_product_reach(spark, data_dir):
    lines = read_staged(spark, data_dir)
    sales = defaultdict(list)
    for product, category, *sale in values(
        lines, "product_id", "category", "transaction_id", "user_id"
    ):
        sales[product, category].append(sale)
    actual = values(queries.approx_product_customers(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(sales)
    for product, category, row_count, times_sold, buyer_count in actual:
        transactions, users = map(set, zip(*sales[product, category]))
        assert row_count == len(sales[product, category])
        assert (
            is_close(times_sold, len(transactions))
            and is_close(buyer_count, len(users))
            and buyer_count >= 1
        )


def test_high_cardinality_sketch_is_accurate_and_ignores_duplicates(spark):
    lines = spark.range(300_000).select(
        F.lit("P1").alias("product_id"),
        F.lit("BOOKS").alias("category"),
        F.md5(F.col("id").cast("string")).alias("transaction_id"),
        (F.col("id") % 50_000).cast("string").alias("user_id"),
    )
    baseline, with_duplicates = (
        values(
            estimates.estimate_product_reach(df),
            "times_sold_estimate",
            "unique_customers_estimate",
        )
        for df in (lines, lines.union(lines).repartition(3))
    )
    assert baseline == with_duplicates
    assert all(map(is_close, baseline[0], (300_000, 50_000)))


def test_rolling_buyers(spark, data_dir):
    daily_users = defaultdict(list)
    for day, category, user in values(
        read_staged(spark, data_dir), "purchase_date", "category", "user_id"
    ):
        for group in (category, "ALL"):
            daily_users[day, group].append(user)
    expected = {}
    for report_day in (date(2024, 1, 1) + timedelta(days=n) for n in range(366)):
        for group in {group for _, group in daily_users}:
            window_days = [report_day - timedelta(days=offset) for offset in range(30)]
            if users := [
                user
                for day in window_days
                for user in daily_users.get((day, group), [])
            ]:
                expected[report_day, group] = len(users), len(set(users))
    actual = values(queries.approx_rolling_buyers(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(expected)
    for report_day, group, row_count, buyer_count in actual:
        assert row_count == expected[report_day, group][0] and is_close(
            buyer_count, expected[report_day, group][1]
        )


def test_price_quantiles(spark, data_dir):
    prices_by_group = defaultdict(list)
    for price, loaded_at, category in values(
        read_staged(spark, data_dir), "final_price", "loaded_at", "category"
    ):
        prices_by_group[loaded_at.date().replace(day=1), category].append(price)
    actual = values(queries.approx_price_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(prices_by_group)
    for month, category, row_count, *quantiles in actual:
        prices = prices_by_group[month, category]
        assert (
            row_count == len(prices)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(prices)
        )
        for probability, price in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            assert bisect_left(prices, price) <= (probability + 0.002) * row_count + 1
            assert bisect_right(prices, price) >= (probability - 0.002) * row_count - 1


def test_hot_keys_are_exactly_those_in_at_least_half_a_percent_of_rows(spark, data_dir):
    lines = values(read_staged(spark, data_dir), "user_id", "product_id")
    counts = Counter(key for line in lines for key in zip(("user", "product"), line))
    expected = [
        (*key, count, len(lines))
        for key, count in counts.items()
        if 200 * count >= len(lines)
    ]
    assert values(queries.approx_hot_keys(spark, data_dir)) == sorted(expected)
