"""Exchange rate and currency conversion queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.currency import conversion
from tillhouse.currency.chains import convert_revenue_via_chains
from tillhouse.currency.rates import SOURCE_CURRENCY, get_latest_rates_by_pair
from tillhouse.models.staging import read_staged, read_transactions
from tillhouse.operators.frames import union_all
from tillhouse.sources.inputs import RATES, REGIONAL_PURCHASES, read_input


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate for each currency pair."""
    return get_latest_rates_by_pair(read_input(spark, data_dir, RATES))


def conversion_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert 100 USD to GBP to preview the rate a build will use."""
    return conversion.preview_conversion(read_input(spark, data_dir, RATES))


def asof_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line item to GBP at the rate as of its purchase date."""
    return conversion.convert_at_purchase_date(
        read_staged(spark, data_dir), read_input(spark, data_dir, RATES)
    )


def regional_orders_gbp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each local-currency line item to GBP at the rate as of its purchase date."""
    regional_df = conversion.stage_regional(
        read_input(spark, data_dir, REGIONAL_PURCHASES)
    )
    return conversion.convert_regional(regional_df, read_input(spark, data_dir, RATES))


def revenue_by_reporting_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue in each currency quoted against USD."""
    rates_df = read_input(spark, data_dir, RATES)
    return conversion.compute_revenue_per_currency(
        read_transactions(spark, data_dir), rates_df
    )


def fx_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the order fact table's single rate misstates revenue, per month and category."""
    return conversion.restate_revenue(
        read_transactions(spark, data_dir), read_input(spark, data_dir, RATES)
    )


def chained_rate_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert regional revenue per currency to GBP, using cross rates where there is no direct rate."""
    regional_df = conversion.stage_regional(
        read_input(spark, data_dir, REGIONAL_PURCHASES)
    )
    return convert_revenue_via_chains(regional_df, read_input(spark, data_dir, RATES))


def rate_staleness(
    spark: SparkSession, data_dir: str, stale_after_days: int = 31
) -> DataFrame:
    """Report missing and stale rates per currency and month, to show where the rates table needs updating."""
    usd_df = read_staged(spark, data_dir).withColumn("currency", F.lit(SOURCE_CURRENCY))
    regional_df = conversion.stage_regional(
        read_input(spark, data_dir, REGIONAL_PURCHASES)
    )
    return conversion.compute_rate_staleness(
        union_all([usd_df, regional_df]),
        read_input(spark, data_dir, RATES),
        stale_after_days,
    )
