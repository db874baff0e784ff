"""Data quality checks and supporting reports for a directory of input tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.currency.rates import get_latest_rate, null_rate
from tillhouse.functions.dates import loaded_before
from tillhouse.models.declarations import ORDERS, PRODUCTS, USERS
from tillhouse.models.masters import publish_masters
from tillhouse.models.orders import (
    derive_orders,
    get_dimension_keys,
    build_orders_per_listing,
    product_listings,
    read_orders,
)
from tillhouse.models.products import build_products
from tillhouse.models.staging import STAGING, read_staged, deduplicate_transactions
from tillhouse.models.users import build_users
from tillhouse.operators.frames import union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.scratch import materialize
from tillhouse.quality import quarantine
from tillhouse.quality.checks import Suite
from tillhouse.quality.dictionary import describe_columns
from tillhouse.quality.lookalikes import find_merge_candidates
from tillhouse.quality.runner import (
    RESULTS_TABLE,
    failures_by_day,
    record_results,
    run_checks,
)
from tillhouse.quality.suite import (
    KNOWN_DELETION_REASON,
    KNOWN_ORDER_STATUS,
    KNOWN_PAYMENT_METHOD,
    standard_suite,
)
from tillhouse.schedule import DECEMBER_RUN, YEAR_END_RUN
from tillhouse.sources.inputs import DELETION_REQUESTS, PURCHASES, RATES, read_input
from tillhouse.sources.warehouse import Warehouse


def _read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, data_dir, name) for name in (PURCHASES, RATES)}


def _orders_and_dimension_keys(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> dict[str, DataFrame]:
    staged_df = read_staged(spark, data_dir)
    rate = get_latest_rate(read_input(spark, data_dir, RATES))
    users_df, products_df = run_concurrently(
        spark,
        lambda: materialize(get_dimension_keys(staged_df, "user")),
        lambda: materialize(product_listings(staged_df)),
    )
    orders_df = build_orders_per_listing(
        staged_df, products_df, rate, run_time, own_products=True
    )
    return {ORDERS.name: orders_df, USERS.name: users_df, PRODUCTS.name: products_df}


def _run_standard_tests(
    models: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    suite = standard_suite(run_time.date())
    return run_checks(models, {model: suite[model] for model in models})


def quality_test_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
    suite: Suite | None = None,
) -> DataFrame:
    """Build the master tables, run the full suite, and write the results with the overall pass/fail status."""
    warehouse = Warehouse(spark, output_dir)
    models = _read_sources(spark, data_dir) | {
        STAGING: read_staged(spark, data_dir, run_time)
    }
    models |= publish_masters(warehouse, models[STAGING], models[RATES], run_time)
    results_df = run_checks(models, suite or standard_suite(run_time.date()))
    return record_results(warehouse.table(RESULTS_TABLE), results_df, run_time).results


def dq_sources(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Validate the raw purchases and exchange rates before downstream models are built."""
    return _run_standard_tests(_read_sources(spark, data_dir), run_time)


def dq_staging(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Validate the staged purchase lines."""
    return _run_standard_tests(
        {STAGING: read_staged(spark, data_dir, run_time)}, run_time
    )


def dq_master_users(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Validate the user dimension without publishing it."""
    users_df = materialize(build_users(read_staged(spark, data_dir), run_time))
    return _run_standard_tests({USERS.name: users_df}, run_time)


def dq_master_products(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Validate the product dimension without publishing it."""
    products_df = materialize(build_products(read_staged(spark, data_dir), run_time))
    return _run_standard_tests({PRODUCTS.name: products_df}, run_time)


def dq_master_orders(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Validate the order fact table and its foreign keys to both dimensions without publishing it."""
    models = _orders_and_dimension_keys(spark, data_dir, run_time)
    return run_checks(
        models, {ORDERS.name: standard_suite(run_time.date())[ORDERS.name]}
    )


def dq_quarantine_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Split orders into clean and quarantine tables, and return the quarantined rows with their failed tests."""
    warehouse = Warehouse(spark, output_dir)
    models = _orders_and_dimension_keys(spark, data_dir, run_time)
    quarantine_table = warehouse.table(quarantine.QUARANTINED_ORDERS_TABLE)
    quarantine.split_by_tests(
        models[ORDERS.name],
        standard_suite(run_time.date())[ORDERS.name],
        models,
        warehouse.table(quarantine.CLEAN_ORDERS_TABLE),
        quarantine_table,
    )
    return quarantine_table.read().select(
        "order_master_id",
        "product_category",
        "order_date",
        "original_price",
        "original_final_price",
        "discount_percentage",
        "source_loaded_at",
        "failed_tests",
        "failure_count",
    )


def dq_failures_by_day(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Count staging failures by test and load date, to distinguish a single bad load from a recurring issue."""
    return failures_by_day(
        read_staged(spark, data_dir, run_time), standard_suite(run_time.date())[STAGING]
    )


def data_dictionary(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Return the description, null statistics and value range of every master table column."""
    staged_df = read_staged(spark, data_dir, run_time)
    return union_all(
        [
            describe_columns(USERS, build_users(staged_df, run_time)),
            describe_columns(PRODUCTS, build_products(staged_df, run_time)),
            describe_columns(ORDERS, read_orders(spark, data_dir, run_time)),
        ]
    )


def rejected_raw_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the raw rows that staging rejects."""
    rejected_df = quarantine.find_rejected_rows(read_input(spark, data_dir, PURCHASES))
    return (
        Warehouse(spark, output_dir)
        .table(quarantine.REJECTED_RAW_TABLE)
        .replace(rejected_df)
    )


def lookalike_users(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Return users whose IDs differ only by invisible characters, with the segment they would have if merged."""
    return find_merge_candidates(
        materialize(build_users(read_staged(spark, data_dir), run_time))
    )
