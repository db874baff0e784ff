"""Entry points that build each mart from a directory of input tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.currency.rates import get_latest_rate
from tillhouse.incremental.dimension_history import derive_segment_periods
from tillhouse.marts import (
    baskets,
    closes,
    customers,
    estimates,
    sales,
    statuses,
    value,
)
from tillhouse.marts.storefronts import (
    current_orders,
    publish_storefront_orders,
    read_storefronts,
)
from tillhouse.models.staging import read_staged, read_transactions
from tillhouse.models.users import user_metrics, user_profiles
from tillhouse.operators.scratch import materialize
from tillhouse.schedule import (
    FIRST_DAY,
    LAST_DAY,
    MONTHLY_CLOSES,
    QUARTERLY_RUNS,
    YEAR_END_RUN,
)
from tillhouse.sources.inputs import DELETION_REQUESTS, RATES, read_input
from tillhouse.sources.warehouse import Warehouse


def order_headers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one order header per user and day, with GBP totals."""
    rate = get_latest_rate(read_input(spark, data_dir, RATES))
    headers = sales.roll_up_orders(read_transactions(spark, data_dir), rate)
    return Warehouse(spark, output_dir).table("marts.order_headers").replace(headers)


def category_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GBP revenue, discounts and buyers by month, category and payment method, with subtotals."""
    rate = get_latest_rate(read_input(spark, data_dir, RATES))
    return sales.revenue_with_subtotals(read_transactions(spark, data_dir), rate)


def top_products_by_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by revenue for each category and month."""
    return sales.best_sellers(read_transactions(spark, data_dir), top)


def products_bought_together(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Write and return each product's most frequently co-purchased products, for cross-selling."""
    copurchases = baskets.top_copurchased_products(
        read_transactions(spark, data_dir), top
    )
    return (
        Warehouse(spark, output_dir)
        .table("marts.products_bought_together")
        .replace(copurchases)
    )


def storefront_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the order fact table for all storefronts, with status and GBP value before and after refunds."""
    facts = read_storefronts(spark, data_dir)
    rates = read_input(spark, data_dir, RATES)
    return publish_storefront_orders(Warehouse(spark, output_dir), facts, rates)


def monthly_revenue_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = MONTHLY_CLOSES,
) -> DataFrame:
    """Close GBP revenue as of each run time, and return the ledger of all closes."""
    facts = read_storefronts(spark, data_dir)
    rates = read_input(spark, data_dir, RATES)
    return closes.close_revenue(Warehouse(spark, output_dir), facts, rates, run_times)


def rfm_scores(
    spark: SparkSession, data_dir: str, today: date = YEAR_END_RUN.date()
) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per user."""
    users = user_profiles(user_metrics(read_staged(spark, data_dir)))
    return customers.score_rfm(materialize(customers.compute_rfm_metrics(users, today)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for each monthly cohort of first-time buyers."""
    return customers.compute_cohort_retention(read_transactions(spark, data_dir))


def revenue_by_segment_history(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = QUARTERLY_RUNS
) -> DataFrame:
    """Return revenue by the buyer's segment as of the last run before the purchase and their current segment."""
    periods = derive_segment_periods(read_staged(spark, data_dir), run_times)
    return customers.revenue_by_segment(read_transactions(spark, data_dir), periods)


def segment_migration(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = QUARTERLY_RUNS
) -> DataFrame:
    """Count segment transitions per run, to track whether new customers become repeat customers."""
    return customers.count_segment_moves(
        derive_segment_periods(read_staged(spark, data_dir), run_times)
    )


def approx_product_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the product dimension's distinct transaction and customer counts."""
    return estimates.estimate_product_reach(read_staged(spark, data_dir))


def approx_rolling_buyers(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Estimate distinct buyers over the trailing 30 days, for each day in the date range."""
    return estimates.estimate_rolling_buyers(
        read_staged(spark, data_dir), first_day, last_day
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per load month and category, to monitor distribution shifts that averages hide."""
    return estimates.estimate_price_quantiles(read_staged(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products that appear in at least 0.5% of all rows, such as shared accounts."""
    return estimates.find_heavy_hitters(read_staged(spark, data_dir))
