"""Tests for incremental merges, SCD Type 2 history and backfills, including idempotency and failure recovery."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    RUN_TIME,
    frame,
    md5,
    make_staged_with_key_date,
    staged,
    stopped_before_publishing,
    make_transactions_df,
    values,
)
from tillhouse.currency.rates import null_rate
from tillhouse.functions.dates import loaded_before
from tillhouse.incremental import orders, repair
from tillhouse.incremental.backfill import backfill, get_staged_table
from tillhouse.incremental.dimension_history import (
    PRODUCT_SALES_TABLE,
    track_product_history,
    track_user_history,
)
from tillhouse.models.orders import derive_orders, get_dimension_keys
from tillhouse.session import MERGE_PERIOD_CONF, overridden
from tillhouse.sources.inputs import RATES

APRIL, MAY, JUNE = (datetime(2024, month, 1) for month in (4, 5, 6))


def make_status_event(event_id, status, hour, **overrides):
    return {
        "event_id": event_id,
        "order_status": status,
        "changed_at": f"2024-03-20 {hour:02d}:00",
    } | overrides


def test_merge_updates_only_listed_columns_and_affected_partitions(spark, warehouse):
    correction = {"loaded_at": APRIL, "payment_method": "Credit Card"}
    invalid_date_line = {"purchase_date": "never", "loaded_at": APRIL}
    lines = staged(
        spark, {}, {"purchase_date": "01-01-2024"}, correction, invalid_date_line
    )
    rates = frame(spark, RATES, {})
    table = warehouse.table(orders.MERGED_ORDERS_TABLE)
    orders.load_orders(warehouse, lines, rates, APRIL, before=APRIL)
    initial_partitions = table.folders()
    with stopped_before_publishing(orders.MERGED_ORDERS_TABLE):
        orders.load_orders(warehouse, lines, rates, MAY)
    assert table.folders() == initial_partitions

    orders.load_orders(warehouse, lines, rates, MAY)
    rerun_orders = orders.load_orders(warehouse, lines, rates, JUNE)
    assert values(
        rerun_orders,
        "order_date",
        "payment_method",
        "dbt_processed_at",
        "dbt_updated_at",
    ) == [
        (None, "UPI", MAY, MAY),
        (date(2024, 1, 1), "UPI", APRIL, APRIL),
        (date(2024, 3, 15), "UPI", APRIL, MAY),
    ]
    assert table.folders()["2024-01-01"] == initial_partitions["2024-01-01"]
    drift = orders.compute_merge_drift(rerun_orders, lines, rates).filter(
        "differing_rows > 0"
    )
    assert values(drift, "column_name") == ["payment_method", "source_loaded_at"]


def corrupt_partition(table, partition):
    """Deliberately corrupt a partition's files, so that any job that opens them fails."""
    for file in table.read([partition]).inputFiles():
        Path(urlparse(file).path).write_text("not a Parquet file")


@pytest.mark.parametrize(("period", "suffix"), [("month", ""), ("day", "-15")])
def test_merge_prunes_unrelated_partitions_and_does_not_rewrite_insert_only_ones(
    spark, warehouse, period, suffix
):
    existing = [{"purchase_date": f"15-{month}-2024"} for month in ("01", "02", "03")]
    lines = make_staged_with_key_date(
        spark,
        *existing,
        existing[1] | {"user_id": "u2", "loaded_at": APRIL},
        {"loaded_at": APRIL},
    )
    rates = frame(spark, RATES, {})
    table = warehouse.table(orders.MERGED_ORDERS_TABLE)
    with overridden(spark, {MERGE_PERIOD_CONF: period}):
        orders.load_orders(warehouse, lines, rates, APRIL, before=APRIL)
        initial_partitions = table.folders()
        corrupt_partition(table, f"2024-01{suffix}")
        orders.load_orders(warehouse, lines, rates, MAY)
    assert dict(initial_partitions.items() - table.folders().items()).keys() == {
        f"2024-03{suffix}"
    }
    merged = orders.read_orders_between(table, date(2024, 2, 1), date(2024, 4, 1))
    assert values(merged, "dbt_processed_at", "dbt_updated_at") == [
        (APRIL, APRIL),
        (APRIL, MAY),
        (MAY, MAY),
    ]


def test_date_range_read_prunes_month_partitions(spark, warehouse):
    days = ["31-03-2024", "01-04-2024", "20-04-2024", "01-05-2024", "never"]
    fact_df = derive_orders(staged(spark, *[{"purchase_date": day} for day in days]))
    orders.write_orders_by_month(warehouse, fact_df)
    assert orders.write_orders_by_month(warehouse, fact_df).count() == len(days)
    actual = orders.read_orders_between(
        warehouse.table(orders.MONTHLY_ORDERS_TABLE), date(2024, 4, 2), date(2024, 5, 1)
    )
    assert values(actual, "order_date") == [date(2024, 4, 20)]
    assert all("order_month=2024-04" in file for file in actual.inputFiles())


def test_backfill_is_idempotent_and_limited_to_its_date_range(spark, warehouse):
    days = ["14-05-2024", "15-05-2024", "01-06-2024", "never"]
    lines = staged(
        spark,
        *[
            {"purchase_date": day, "loaded_at": loaded_at}
            for day in days
            for loaded_at in (APRIL, JUNE)
        ],
    )
    table = get_staged_table(warehouse)
    date_range = (date(2024, 5, 15), date(2024, 6, 1))
    table.replace(lines.filter(loaded_before(MAY)))
    initial_partitions = table.folders()
    with stopped_before_publishing("staging.transactions"):
        backfill(table, lines, *date_range)
    for _ in range(2):
        backfilled = backfill(table, lines, *date_range)
        assert values(backfilled, "purchase_date") == [
            None,
            date(2024, 5, 14),
            *[date(2024, 5, 15)] * 2,
            date(2024, 6, 1),
        ]
    assert dict(table.folders().items() - initial_partitions.items()).keys() == {
        "2024-05"
    }
    with pytest.raises(ValueError, match="holds no day"):
        backfill(table, lines, *date_range[::-1])


def test_user_history_catches_up_idempotently_after_failed_run(spark, warehouse):
    lines = staged(
        spark, {}, {"loaded_at": APRIL}, {"loaded_at": MAY, "final_price_rs": 1}
    )
    track_user_history(warehouse, lines, [APRIL])
    with stopped_before_publishing("history.users"):
        track_user_history(warehouse, lines, [MAY])
    for _ in range(2):
        history = track_user_history(warehouse, lines, [APRIL, MAY, JUNE])
        assert values(history.drop("user_master_id")) == [
            ("U1", "NEW", 1, 90, APRIL, JUNE, False),
            ("U1", "REPEAT", 2, 181, JUNE, None, True),
        ]


def test_price_drift_above_ten_percent_creates_new_version(spark, warehouse):
    lines = staged(
        spark,
        {},
        {"loaded_at": APRIL, "price_rs": 120},
        {"loaded_at": MAY, "price_rs": "110.03"},
    )
    history = track_product_history(warehouse, lines, [APRIL, MAY, JUNE])
    assert values(history, "avg_price", "dbt_valid_from") == [
        (100, APRIL),
        (Decimal("110.01"), JUNE),
    ]


def test_product_history_is_incremental_and_does_not_double_count_after_failed_run(
    spark, warehouse
):
    april_line = {"loaded_at": APRIL, "price_rs": 120}
    may_line = {"loaded_at": MAY, "price_rs": 140}
    track_product_history(warehouse, staged(spark, {}), [APRIL])
    with stopped_before_publishing(PRODUCT_SALES_TABLE):
        track_product_history(warehouse, staged(spark, april_line), [MAY])
    history = track_product_history(
        warehouse, staged(spark, april_line, may_line), [MAY, JUNE]
    )
    assert values(history, "avg_price", "dbt_valid_from") == [(100, APRIL), (120, JUNE)]


def test_orphans_are_repaired_as_late_dimensions_arrive(spark, warehouse):
    rows = [
        {},
        {"user_id": "u2", "loaded_at": APRIL},
        {"user_id": "u2", "product_id": "p2", "loaded_at": MAY},
    ]

    def get_dimensions_as_of(cutoff):
        return [
            get_dimension_keys(
                staged(spark, *rows).filter(loaded_before(cutoff)), dimension
            )
            for dimension in ("user", "product")
        ]

    table = repair.get_early_orders_table(warehouse)
    table.replace(
        repair.build_orders_with_orphans(
            make_transactions_df(spark, *rows),
            *get_dimensions_as_of(APRIL),
            null_rate(),
            RUN_TIME,
        )
    )
    status_columns = ("user_was_missing", "product_was_missing", "repaired")
    first_run, second_run = (
        values(
            repair.repair_orphans(table, *get_dimensions_as_of(cutoff)), *status_columns
        )
        for cutoff in (MAY, JUNE)
    )
    assert (first_run, second_run) == (
        [(True, False, True), (True, True, False)],
        [(False, True, True)],
    )
    assert set(values(table.read(), "user_master_id", "product_master_id")) == {
        (md5(user), md5(product))
        for user, product in (("U1", "P1"), ("U2", "P1"), ("U2", "P2"))
    }
