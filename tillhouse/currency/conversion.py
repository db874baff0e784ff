"""Currency conversion of purchases and revenue at the exchange rate as of the purchase date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.currency.rates import (
    REPORTING_CURRENCY,
    SOURCE_CURRENCY,
    convert_amounts_to_gbp,
    get_latest_rate,
    filter_valid_rates,
    with_effective_rate,
    with_rate_to_gbp,
)
from tillhouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE, convert_amount, total
from tillhouse.functions.text import normalise
from tillhouse.models.staging import (
    all_not_null,
    filter_dated_transactions,
    standardise,
)


def preview_conversion(rates_df: DataFrame, amount: int = 100) -> DataFrame:
    """Return one row with a USD amount converted at the rate the order fact table will use."""
    preview_df = rates_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(amount).cast(AMOUNT_TYPE).alias("amount_usd"),
        get_latest_rate(rates_df).alias("rate_used"),
    )
    return preview_df.select(
        F.lit(SOURCE_CURRENCY).alias("from_currency"),
        F.lit(REPORTING_CURRENCY).alias("to_currency"),
        "amount_usd",
        convert_amount("amount_usd", F.col("rate_used")).alias("amount_gbp"),
        "rate_used",
    )


def convert_at_purchase_date(staged_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Convert each line item's prices to GBP at the rate effective on its purchase date."""
    line_items_df = staged_df.select(
        "transaction_id", "purchase_date", "price", "final_price"
    )
    with_rate_df = with_effective_rate(
        line_items_df, filter_valid_rates(rates_df, SOURCE_CURRENCY, REPORTING_CURRENCY)
    )
    return with_rate_df.withColumns(convert_amounts_to_gbp(F.col("rate")))


def clean_currency() -> Column:
    return F.nullif(normalise("currency"), F.lit("")).alias("currency")


def stage_regional(raw_df: DataFrame) -> DataFrame:
    """Stage line items from storefronts that charge in local currency, with a normalised ``currency``."""
    return standardise(raw_df.filter(all_not_null()), extra=[clean_currency()])


def convert_regional(staged_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Convert regional line items to GBP at the direct as-of rate. ``conversion_status`` explains null amounts."""
    rate = F.col("rate")
    status = (
        F.when(F.col("currency").isNull(), "NO_CURRENCY")
        .when(rate.isNotNull(), "OK")
        .when(F.col("purchase_date").isNull(), "NO_DATE")
        .otherwise("NO_RATE")
    )
    return with_rate_to_gbp(staged_df, rates_df).select(
        "transaction_id",
        "user_id",
        "product_id",
        "purchase_date",
        "currency",
        "price",
        "final_price",
        "rate",
        convert_amount("price", rate).alias("price_gbp"),
        convert_amount("final_price", rate).alias("final_price_gbp"),
        status.alias("conversion_status"),
    )


def compute_revenue_per_currency(
    transactions_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Compute monthly revenue in each currency quoted against USD.

    Each sale is rounded individually, so sales with the same date and price convert to the same amount. They
    are pre-aggregated, and only the counts are exploded across the few currency codes.
    """
    source_rates_df = filter_valid_rates(rates_df, SOURCE_CURRENCY)
    price_points_df = (
        filter_dated_transactions(transactions_df)
        .groupBy("order_month", "purchase_date", "final_price")
        .agg(F.count("*").alias("sales"))
        .withColumn("codes", source_rates_df.agg(F.collect_set("currency_to")).scalar())
        .withColumn("currency_to", F.explode("codes"))
    )
    sales_count, rate = F.col("sales"), F.col("rate")
    return (
        with_effective_rate(price_points_df, source_rates_df)
        .groupBy("order_month", F.col("currency_to").alias("reporting_currency"))
        .agg(
            F.sum(sales_count).alias("transactions"),
            F.sum(F.when(rate.isNull(), sales_count).otherwise(0)).alias("unconverted"),
            total(convert_amount("final_price", rate, TOTAL_TYPE) * sales_count).alias(
                "revenue"
            ),
        )
    )


def restate_revenue(transactions_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Compare GBP revenue at the latest rate with revenue at as-of rates, per month and category."""
    return (
        with_effective_rate(
            filter_dated_transactions(transactions_df),
            filter_valid_rates(rates_df, SOURCE_CURRENCY, REPORTING_CURRENCY),
        )
        .filter(F.col("rate").isNotNull())
        .withColumn(
            "at_latest_rate",
            convert_amount("final_price", get_latest_rate(rates_df), TOTAL_TYPE),
        )
        .groupBy("order_month", "category")
        .agg(
            F.count("*").alias("transactions"),
            total("final_price").alias("revenue_usd"),
            total("at_latest_rate").alias("revenue_latest_gbp"),
            total(convert_amount("final_price", F.col("rate"), TOTAL_TYPE)).alias(
                "revenue_asof_gbp"
            ),
        )
        .withColumn(
            "restatement_gbp",
            (F.col("revenue_asof_gbp") - F.col("revenue_latest_gbp")).cast(TOTAL_TYPE),
        )
    )


def compute_rate_staleness(
    staged_df: DataFrame, rates_df: DataFrame, stale_after_days: int = 31
) -> DataFrame:
    """Summarise line items with a missing or stale GBP rate, per ``currency`` and month.

    Rates never expire, so a pair that is no longer quoted would otherwise go undetected.
    """
    non_gbp_df = filter_dated_transactions(staged_df).filter(
        F.col("currency") != REPORTING_CURRENCY
    )
    daily_df = non_gbp_df.groupBy(
        F.col("currency").alias("currency_from"), "order_month", "purchase_date"
    ).agg(F.count("*").alias("lines"), total("final_price").alias("amount"))
    age_days = F.datediff("purchase_date", "rate_date")
    line_count = F.col("lines")
    return (
        with_effective_rate(
            daily_df, filter_valid_rates(rates_df, target=REPORTING_CURRENCY)
        )
        .groupBy(F.col("currency_from").alias("currency"), "order_month")
        .agg(
            F.sum(line_count).alias("lines"),
            F.sum(F.when(age_days.isNull(), line_count).otherwise(0)).alias(
                "lines_without_rate"
            ),
            F.sum(F.when(age_days > stale_after_days, line_count).otherwise(0)).alias(
                "stale_lines"
            ),
            total(
                F.when(age_days > stale_after_days, F.col("amount")).otherwise(0)
            ).alias("stale_amount_local"),
            F.max(age_days).alias("oldest_rate_days"),
        )
    )
