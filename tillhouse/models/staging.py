"""Staging model: filter, key and standardise raw purchase lines. Staging is a projection and needs no shuffle."""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import instant, parse_day_first
from tillhouse.functions.keys import key_date, pack_key, transaction_key, unpack_key
from tillhouse.functions.text import lookup_code, normalise
from tillhouse.schedule import YEAR_END_RUN
from tillhouse.sources.inputs import PURCHASES, read_input

STAGING = "staging_transactions"

# Purchase lines with a null in any of these columns are dropped.
REQUIRED_COLUMNS = (
    "user_id",
    "product_id",
    "purchase_date",
    "price_rs",
    "final_price_rs",
)

# Mappings from source category and payment method values to standard codes.
CATEGORY_CODES = {
    "Beauty": "BEAUTY",
    "Books": "BOOKS",
    "Clothing": "CLOTHING",
    "Electronics": "ELECTRONICS",
    "Home & Kitchen": "HOME_AND_KITCHEN",
    "Sports": "SPORTS",
    "Toys": "TOYS",
}
OTHER_CATEGORY = "OTHER"
PAYMENT_CODES = {
    "Cash on Delivery": "CASH_ON_DELIVERY",
    "Credit Card": "CREDIT_CARD",
    "Debit Card": "DEBIT_CARD",
    "Net Banking": "NET_BANKING",
    "UPI": "UPI",
}

# Deduplication keeps the row of each transaction that sorts highest by these columns. Nulls sort lowest.
DEDUP_ORDER = (
    "loaded_at",
    "price",
    "discount_percentage",
    "payment_method",
    "category",
    "user_id",
    "product_id",
    "purchase_date",
    "final_price",
)


def all_not_null(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])


def standardise(
    raw: DataFrame,
    *,
    category_code: Column | None = None,
    payment_code: Column | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Add the transaction key to raw lines and clean their values.

    ``category_code`` and ``payment_code`` override the default mappings. ``extra`` is evaluated on the raw values.
    """
    if category_code is None:
        category_code = lookup_code(F.col("category"), CATEGORY_CODES)
    if payment_code is None:
        payment_code = lookup_code(F.col("payment_method"), PAYMENT_CODES)
    return raw.select(
        transaction_key().alias("transaction_id"),
        normalise("user_id").alias("user_id"),
        normalise("product_id").alias("product_id"),
        F.coalesce(category_code, F.lit(OTHER_CATEGORY)).alias("category"),
        parse_day_first(F.col("purchase_date")).alias("purchase_date"),
        F.coalesce(payment_code, normalise("payment_method")).alias("payment_method"),
        F.col("price_rs").alias("price"),
        F.col("discount").alias("discount_percentage"),
        F.col("final_price_rs").alias("final_price"),
        "loaded_at",
        *extra,
    )


def stage(raw: DataFrame, run_time: datetime, **options) -> DataFrame:
    """Standardise lines that have all required values, using ``options``. Duplicates and invalid dates are kept."""
    return standardise(raw.filter(all_not_null()), **options).withColumn(
        "dbt_processed_at", instant(run_time)
    )


def deduplicate_transactions(staged: DataFrame, **aggregates: Column) -> DataFrame:
    """One whole row per transaction: its latest delivery, with the time of the first and their number.

    As an aggregate, this reduces any number of copies of one line before the shuffle. Further ``aggregates``
    see all deliveries.
    """
    return deduplicate_packed_lines(with_packed_ids(staged), **aggregates)


def with_packed_ids(staged: DataFrame) -> DataFrame:
    return staged.withColumn("transaction_id", pack_key("transaction_id"))


def deduplicate_packed_lines(
    lines: DataFrame, *partition_columns: str, **aggregates: Column
) -> DataFrame:
    """Deduplicate the output of ``with_packed_ids``, as described in ``deduplicate_transactions``.

    ``partition_columns`` must be constant within a transaction. Input partitioned by them is not shuffled again.
    """
    deduplicated = lines.groupBy(*partition_columns, "transaction_id").agg(
        F.max(F.struct(*DEDUP_ORDER)).alias("survivor"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.count("*").alias("deliveries"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    value_columns = [
        f"survivor.{name}" for name in lines.columns if name in DEDUP_ORDER
    ]
    key = unpack_key("transaction_id").alias("transaction_id")
    return deduplicated.select(
        key, *value_columns, "first_loaded_at", "deliveries", *aggregates
    )


def filter_dated_transactions(transactions: DataFrame) -> DataFrame:
    """Keep rows with a parsed purchase date and add the first day of that month as ``order_month``."""
    purchase_date = F.col("purchase_date")
    return transactions.filter(purchase_date.isNotNull()).withColumn(
        "order_month", F.trunc(purchase_date, "month")
    )


def read_staged(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Read and stage the purchase lines in ``data_dir``, including duplicates."""
    return stage(read_input(spark, data_dir, PURCHASES), run_time)


def read_for_merging(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Read staged lines like ``read_staged``, adding the ``key_date`` that a merge uses to locate each line."""
    return stage(read_input(spark, data_dir, PURCHASES), run_time, extra=[key_date()])


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, stage and deduplicate the purchases in ``data_dir``."""
    return deduplicate_transactions(read_staged(spark, data_dir))
