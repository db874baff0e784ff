"""Full refresh pipeline: ingest CSV files, build the master tables and run data quality checks."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.grading import ERROR, PASS, WARN
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.models.declarations import ORDERS, PRODUCTS, USERS
from tillhouse.models.masters import publish_masters
from tillhouse.models.publication import publish_staging_view
from tillhouse.models.staging import STAGING, stage
from tillhouse.operators.frames import union_all
from tillhouse.plans.steps import check_steps
from tillhouse.quality.checks import Suite
from tillhouse.quality.runner import RESULTS_TABLE, record_results, run_checks
from tillhouse.quality.suite import standard_suite
from tillhouse.sources.catalog import register_tables
from tillhouse.sources.files import Files
from tillhouse.sources.inputs import (
    DELETION_REQUESTS,
    LANDING_FOLDER,
    PURCHASES,
    RATE_FILE,
    RATES,
    has_input,
    read_input,
)
from tillhouse.sources.landing import (
    RATE_TABLE,
    RAW_TABLE,
    NothingToLoad,
    ingest_exports,
    ingest_rates,
)
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("ingest", "staging", "masters", "tests")

# The monetary column to sum for each model.
_AMOUNT_COLUMNS = {
    PURCHASES: "final_price_rs",
    STAGING: "final_price",
    USERS.name: "lifetime_value",
    PRODUCTS.name: "avg_price",
    ORDERS.name: "final_price_gbp",
}


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_time: datetime,
    steps: Collection[str] = STEPS,
    suite: Suite | None = None,
    catalog: bool = False,
) -> Warehouse:
    """Run the selected ``STEPS`` in order. Each reads the stored output of upstream steps from this or a prior run.

    Every table is replaced atomically, so an interrupted refresh is safe to rerun. Data quality checks run last
    and failures do not block publication; the overall status is stored with the results.

    Any deletion requests in the input directory or the warehouse are applied to the master tables. Staging is
    registered as a view in the session catalog. If ``catalog`` is set, all tables are registered there and the
    fact table is partitioned by month.
    """
    check_steps(steps, STEPS)
    warehouse = Warehouse(spark, output_dir)
    if "ingest" in steps:
        if not Files(spark, input_dir).exists(RATE_FILE):
            raise NothingToLoad(f"no {RATE_FILE} in {input_dir}")
        ingest_exports(warehouse, f"{input_dir}/{LANDING_FOLDER}", run_time)
        ingest_rates(warehouse, f"{input_dir}/{RATE_FILE}")
    sources = _read_sources(warehouse, run_time)
    if "staging" in steps:
        spark.table(publish_staging_view(warehouse, run_time)).createOrReplaceTempView(
            STAGING
        )
    if "masters" in steps:
        paths = [
            path
            for path in (input_dir, warehouse.root)
            if has_input(spark, path, DELETION_REQUESTS)
        ]
        requests = (
            union_all(read_input(spark, path, DELETION_REQUESTS) for path in paths)
            if paths
            else None
        )
        publish_masters(
            warehouse,
            sources[STAGING],
            sources[RATES],
            run_time,
            requests,
            by_month=catalog,
        )
    if "tests" in steps:
        results = run_checks(
            read_stored_models(warehouse, run_time),
            suite or standard_suite(run_time.date()),
        )
        record_results(warehouse.table(RESULTS_TABLE), results, run_time)
    if catalog:
        log.info("registered %s", ", ".join(register_tables(warehouse)))
    return warehouse


def _read_sources(warehouse: Warehouse, run_time: datetime) -> dict[str, DataFrame]:
    raw = warehouse.table(RAW_TABLE).read()
    return {
        PURCHASES: raw,
        RATES: warehouse.table(RATE_TABLE).read(),
        STAGING: stage(raw, run_time),
    }


def read_stored_models(
    warehouse: Warehouse, run_time: datetime
) -> dict[str, DataFrame]:
    """Return the six models of a refreshed warehouse, keyed by name."""
    masters = {
        contract.name: contract.table(warehouse).read()
        for contract in (USERS, PRODUCTS, ORDERS)
    }
    return _read_sources(warehouse, run_time) | masters


def summarise(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return each model's row count, total amount and check counts by status. The checks must already have run."""
    model_totals = union_all(
        df.agg(
            F.lit(model).alias("model"),
            F.count("*").alias("row_count"),
            (
                total(_AMOUNT_COLUMNS[model])
                if model in _AMOUNT_COLUMNS
                else F.lit(None).cast(TOTAL_TYPE)
            ).alias("amount_total"),
        )
        for model, df in read_stored_models(warehouse, run_time).items()
    )
    status_by_column = {
        "tests_passed": PASS,
        "tests_warned": WARN,
        "tests_failed": ERROR,
    }
    status_counts = (
        warehouse.table(RESULTS_TABLE)
        .read()
        .groupBy("model")
        .agg(
            *[
                F.count_if(F.col("status") == status).alias(name)
                for name, status in status_by_column.items()
            ]
        )
    )
    return model_totals.join(status_counts, "model", "left").fillna(
        0, list(status_by_column)
    )
