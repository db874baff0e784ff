"""Entry points that build staging and the master tables from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import loaded_before
from tillhouse.models.declarations import ORDERS, PRODUCTS
from tillhouse.models.mappings import find_unmapped, stage_with_mappings
from tillhouse.models.masters import publish_masters
from tillhouse.models.products import build_products
from tillhouse.models.publication import (
    append_raw,
    summarise_models_by_month,
    publish_for_sql,
)
from tillhouse.models.staging import STAGING, read_staged, read_transactions, stage
from tillhouse.models.users import build_users
from tillhouse.operators.scratch import materialize
from tillhouse.schedule import DECEMBER_RUN, YEAR_END_RUN
from tillhouse.sources.inputs import MAPPINGS, PURCHASES, RATES, read_input
from tillhouse.sources.warehouse import Warehouse


def staging_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Publish the staged purchase lines as the session's view ``staging_transactions``, and return it."""
    read_staged(spark, data_dir, run_time).createOrReplaceTempView(STAGING)
    return spark.table(STAGING)


def mapping_table_staging(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Stage the purchase lines, standardising categories and payment methods through the mapping table."""
    mappings = read_input(spark, data_dir, MAPPINGS)
    return stage_with_mappings(
        read_input(spark, data_dir, PURCHASES), mappings, run_time
    )


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw categories and payment methods that are missing from the mapping table."""
    return find_unmapped(
        read_input(spark, data_dir, PURCHASES), read_input(spark, data_dir, MAPPINGS)
    )


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical row per transaction, deduplicating re-sent and corrected lines."""
    return read_transactions(spark, data_dir)


def master_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Rebuild the product dimension and return the stored table."""
    products = build_products(read_staged(spark, data_dir), run_time)
    return PRODUCTS.publish(Warehouse(spark, output_dir), products)


def master_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Rebuild both dimensions and the order fact table, and return the stored fact table."""
    staged = read_staged(spark, data_dir, run_time)
    rates = read_input(spark, data_dir, RATES)
    return publish_masters(Warehouse(spark, output_dir), staged, rates, run_time)[
        ORDERS.name
    ]


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_at: datetime = DECEMBER_RUN,
) -> DataFrame:
    """Publish staging and the masters to the catalog, append later loads, and summarise the models in a new session."""
    warehouse = Warehouse(spark, output_dir)
    raw = read_input(spark, data_dir, PURCHASES)
    staged = stage(
        append_raw(warehouse, raw, before=published_at).filter(
            loaded_before(published_at)
        ),
        published_at,
    )
    publish_masters(
        warehouse,
        staged,
        read_input(spark, data_dir, RATES),
        published_at,
        by_month=True,
    )
    catalog_names = publish_for_sql(warehouse, published_at)
    append_raw(warehouse, raw)
    return materialize(
        summarise_models_by_month(spark.newSession(), catalog_names), read_with=spark
    )
