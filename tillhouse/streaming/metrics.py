"""Daily revenue and hourly load quality metrics, computed from a stream of raw purchase lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.currency.rates import (
    REPORTING_CURRENCY,
    SOURCE_CURRENCY,
    filter_valid_rates,
    with_effective_rate,
)
from tillhouse.functions.grading import ERROR, PASS, WARN
from tillhouse.functions.money import convert_amount, total
from tillhouse.models.staging import all_not_null, standardise
from tillhouse.quality.checks import non_negative, percent_range, positive
from tillhouse.quality.suite import KNOWN_PAYMENT_METHOD
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.repeats import deduplicate_rows
from tillhouse.streaming.sinks import Pace, start_upserts

DAILY_REVENUE_TABLE = "live.daily_revenue"
LOAD_QUALITY_TABLE = "live.load_quality"


def maintain_daily_revenue(
    warehouse: Warehouse, raw_df: DataFrame, rates_df: DataFrame, config: Pace = Pace()
) -> StreamingQuery:
    """Maintain revenue per purchase date. Transactions are deduplicated, and late ones update their original date."""
    lines_df = standardise(raw_df.filter(all_not_null())).filter(
        F.col("purchase_date").isNotNull()
    )
    sales_df = deduplicate_rows(
        lines_df.select("transaction_id", "purchase_date", "final_price")
    )
    daily_revenue_df = (
        with_effective_rate(
            sales_df, filter_valid_rates(rates_df, SOURCE_CURRENCY, REPORTING_CURRENCY)
        )
        .groupBy("purchase_date")
        .agg(
            F.count("*").alias("transactions"),
            total("final_price").alias("revenue_usd"),
            total(convert_amount("final_price", F.col("rate"))).alias("revenue_gbp"),
        )
    )
    return start_upserts(
        daily_revenue_df, warehouse.table(DAILY_REVENUE_TABLE), "purchase_date", config
    )


def maintain_load_quality(
    warehouse: Warehouse, raw_df: DataFrame, config: Pace = Pace()
) -> StreamingQuery:
    """Maintain counts, per load hour, of rows that staging rejects and rows that fail its row-level checks."""
    is_staged = F.col("is_staged")
    errors = {
        "rejected_rows": ~is_staged,
        "bad_dates": is_staged & F.col("purchase_date").isNull(),
        "bad_prices": is_staged
        & (positive("price").fails() | non_negative("final_price").fails()),
    }
    warnings = {
        "bad_discounts": is_staged & percent_range("discount_percentage").fails(),
        "unknown_payments": is_staged & KNOWN_PAYMENT_METHOD.fails(),
    }
    status = (
        F.when(F.greatest(*errors) > 0, ERROR)
        .when(F.greatest(*warnings) > 0, WARN)
        .otherwise(PASS)
    )
    hourly_quality_df = (
        standardise(raw_df, extra=[all_not_null().alias("is_staged")])
        .groupBy(F.window("loaded_at", "1 hour"))
        .agg(
            F.count("*").alias("raw_rows"),
            *[F.count_if(c).alias(name) for name, c in (errors | warnings).items()]
        )
        .select(
            F.col("window.start").alias("window_start"),
            "raw_rows",
            *errors,
            *warnings,
            status.alias("status")
        )
    )
    return start_upserts(
        hourly_quality_df, warehouse.table(LOAD_QUALITY_TABLE), "window_start", config
    )
