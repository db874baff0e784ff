"""Tests for staging and the master tables against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    RUN_TIME,
    frame,
    md5,
    staged,
    make_transactions_df,
    values,
    write_inputs,
)
from tillhouse.currency.rates import get_latest_rate
from tillhouse.models import queries
from tillhouse.models.declarations import ORDERS, PRODUCTS, USERS, SchemaDriftError
from tillhouse.models.mappings import stage_with_mappings
from tillhouse.models.masters import publish_masters
from tillhouse.models.orders import build_orders
from tillhouse.models.products import build_products
from tillhouse.models.staging import CATEGORY_CODES, PAYMENT_CODES, REQUIRED_COLUMNS
from tillhouse.models.users import build_users
from tillhouse.sources.inputs import MAPPINGS, PURCHASES, RATES

TRANSACTION_ID = md5("u1-p1-15-03-2024-90.00")
DAY = date(2024, 3, 15)
LOAD = datetime(2024, 3, 15, 10)


def test_staging_is_published_as_view_with_given_run_time(spark, tmp_path):
    run_time = datetime(2030, 5, 6, 7)
    queries.staging_transactions(
        spark, write_inputs(tmp_path, raw_ecommerce_data=[{}]), run_time
    )
    assert values(spark.sql("SELECT * FROM staging_transactions")) == [
        (TRANSACTION_ID, "U1", "P1", "BOOKS", DAY, "UPI", 100, 10, 90, LOAD, run_time)
    ]


def test_staging_drops_only_rows_with_null_required_columns(spark):
    invalid_rows = [{name: None} for name in REQUIRED_COLUMNS]
    valid_rows = [
        {"user_id": ""},
        {"purchase_date": "31-02-2024"},
        {"category": None, "discount": None},
        {},
        {},
    ]
    assert staged(spark, *invalid_rows, *valid_rows).count() == len(valid_rows)


def test_user_id_is_normalized_but_transaction_id_hashes_raw_value(spark):
    staged_df = staged(spark, {"user_id": "u1"}, {"user_id": " U1"})
    assert values(staged_df, "user_id") == ["U1", "U1"]
    assert set(values(staged_df, "transaction_id")) == {
        TRANSACTION_ID,
        md5(" U1-p1-15-03-2024-90.00"),
    }


@pytest.mark.parametrize(
    "column, codes",
    [
        (
            "category",
            {
                "Home & Kitchen": "HOME_AND_KITCHEN",
                "beauty": "OTHER",
                "Toys ": "OTHER",
                None: "OTHER",
            },
        ),
        (
            "payment_method",
            {
                "Net Banking": "NET_BANKING",
                "net banking": "NET BANKING",
                " upi": "UPI",
                None: None,
            },
        ),
    ],
)
def test_code_mapping_requires_exact_match(spark, column, codes):
    staged_df = staged(
        spark,
        *[
            {"price_rs": index, column: raw_value}
            for index, raw_value in enumerate(codes)
        ]
    )
    assert [code for _, code in values(staged_df, "price", column)] == list(
        codes.values()
    )


def test_mapping_table_of_builtin_codes_matches_default_staging(spark):
    mappings = [
        {"field_name": field, "source_value": raw_value, "standard_value": code}
        for field, codes in (
            ("category", CATEGORY_CODES),
            ("payment_method", PAYMENT_CODES),
        )
        for raw_value, code in codes.items()
    ]
    raw_values = [*CATEGORY_CODES, *PAYMENT_CODES, "books", None]
    rows = [
        {"category": raw_value, "payment_method": raw_value} for raw_value in raw_values
    ]
    mapped_df = stage_with_mappings(
        frame(spark, PURCHASES, *rows), frame(spark, MAPPINGS, *mappings * 2), RUN_TIME
    )
    assert values(mapped_df) == values(staged(spark, *rows))


def test_deduplication_keeps_entire_latest_record(spark):
    later_row = {"loaded_at": "2024-04-01", "payment_method": None}
    result_df = make_transactions_df(
        spark,
        {"price_rs": 500},
        later_row | {"discount": None},
        later_row | {"discount": 5},
    )
    columns = (
        "price",
        "discount_percentage",
        "payment_method",
        "loaded_at",
        "first_loaded_at",
        "deliveries",
    )
    assert values(result_df, *columns) == [
        (100, 5, None, datetime(2024, 4, 1), LOAD, 3)
    ]


def test_duplicate_row_increases_lifetime_value_but_not_order_count(spark):
    users_df = build_users(
        staged(spark, {}, {}, {"purchase_date": "never", "final_price_rs": "0.01"}),
        RUN_TIME,
    )
    metrics = (md5("U1"), "U1", DAY, DAY, 2, Decimal("180.01"), "REPEAT")
    assert values(users_df) == [
        (*metrics, "RAW_ECOMMERCE_DATA", LOAD, RUN_TIME, None, True, False, None, None)
    ]


def test_segments_start_at_two_five_and_ten_orders(spark):
    segments = {1: "NEW", 2: "REPEAT", 4: "REPEAT", 5: "LOYAL", 9: "LOYAL", 10: "VIP"}
    rows = [
        {"user_id": str(order_count), "final_price_rs": n}
        for order_count in segments
        for n in range(order_count)
    ]
    assert (
        dict(
            values(
                build_users(staged(spark, *rows), RUN_TIME),
                "total_orders",
                "customer_segment",
            )
        )
        == segments
    )


def test_avg_discount_is_rounded_twice_and_defaults_to_zero(spark):
    rows = [
        {"discount": "12.49", "price_rs": "0.01"},
        {"discount": "12.50", "price_rs": "0.02"},
    ]
    products_df = build_products(
        staged(spark, *rows, {"product_id": "p2", "discount": None}), RUN_TIME
    )
    assert values(
        products_df, "source_product_id", "times_sold", "avg_price", "avg_discount_pct"
    ) == [
        ("P1", 1, Decimal("0.02"), 13),
        ("P2", 1, 100, 0),
    ]


def test_gbp_discount_is_difference_of_rounded_prices(spark, warehouse):
    rates_df = frame(
        spark, RATES, {"rate": "9"}, {"rate": "0.5", "effective_date": "2030-01-01"}
    )
    staged_df = staged(spark, {"price_rs": "0.04", "final_price_rs": "0.01"})
    orders_df = publish_masters(warehouse, staged_df, rates_df, RUN_TIME)[ORDERS.name]
    expected = [Decimal("0.02"), Decimal("0.01"), Decimal("0.01")]
    assert values(orders_df, "price_gbp", "final_price_gbp", "discount_amount_gbp") == [
        tuple(expected)
    ]


def test_orders_fan_out_per_category_and_are_kept_when_rate_is_missing(
    spark, warehouse
):
    tables = publish_masters(
        warehouse,
        staged(spark, {}, {"category": "Toys"}),
        frame(spark, RATES),
        RUN_TIME,
    )
    assert values(tables[PRODUCTS.name], "product_master_id") == [md5("P1")] * 2
    assert values(
        tables[ORDERS.name], "order_master_id", "product_category", "price_gbp"
    ) == [
        (md5(TRANSACTION_ID), category, None)
        for category in ("BOOKS", "BOOKS", "TOYS", "TOYS")
    ]


def test_orders_without_dimension_match_have_null_foreign_keys(spark, either_size):
    matched_df = staged(spark, {})
    staged_df = staged(spark, {}, {"user_id": "u2"}, {"product_id": "p2"})
    dimensions = build_users(matched_df, RUN_TIME), build_products(matched_df, RUN_TIME)
    orders_df = build_orders(
        staged_df, *dimensions, get_latest_rate(frame(spark, RATES, {})), RUN_TIME
    )
    assert values(
        orders_df, "user_master_id", "product_master_id", "product_category"
    ) == [
        (None, md5("P1"), "BOOKS"),
        (md5("U1"), None, None),
        (md5("U1"), md5("P1"), "BOOKS"),
    ]


def test_master_table_properties_include_ownership_metadata(spark, warehouse):
    publish_masters(warehouse, staged(spark, {}), frame(spark, RATES, {}), RUN_TIME)
    properties = [
        master.table(warehouse).properties() for master in (USERS, PRODUCTS, ORDERS)
    ]
    assert [
        (p["owner"], p["grain"], p["contains_pii"], p["latest_version"])
        for p in properties
    ] == [
        ("data_engineering", "one row per user", True, 1),
        ("data_engineering", "one row per product", False, 1),
        ("data_engineering", "one row per transaction", False, 1),
    ]


def test_schema_drift_or_overflow_leaves_published_table_unchanged(spark, warehouse):
    users_df = build_users(staged(spark, {}), RUN_TIME)
    published_rows = values(
        USERS.publish(warehouse, users_df.select(users_df.columns[::-1]))
    )
    with pytest.raises(SchemaDriftError, match="lifetime_value WRONG_TYPE"):
        USERS.publish(
            warehouse,
            users_df.withColumn(
                "lifetime_value", F.col("lifetime_value").cast("decimal(19,2)")
            ),
        )
    with pytest.raises(Exception, match="does not fit"):
        USERS.publish(
            warehouse,
            build_users(staged(spark, *[{"final_price_rs": 9 * 10**15}] * 2), RUN_TIME),
        )
    assert values(USERS.table(warehouse).read()) == published_rows == values(users_df)
