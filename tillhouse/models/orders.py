"""The order fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.currency.rates import (
    REPORTING_CURRENCY,
    convert_amounts_to_gbp,
    get_latest_rate,
    null_rate,
)
from tillhouse.functions.dates import UNKNOWN_MONTH, instant
from tillhouse.functions.keys import encode_distinct_key, pack_key, surrogate_key
from tillhouse.models.declarations import SOURCE_SYSTEM
from tillhouse.models.gathering import cluster_lines_by_period, period_label
from tillhouse.models.staging import read_staged
from tillhouse.operators.joins import flag_key_exists, sparse_lookup
from tillhouse.operators.merge import labels_of
from tillhouse.operators.scratch import materialize
from tillhouse.schedule import YEAR_END_RUN
from tillhouse.session import merge_period
from tillhouse.sources.inputs import RATES, read_input
from tillhouse.sources.tables import Partition, Table

# Valid order statuses. The source exports have no status, so every order starts as completed.
COMPLETED, PENDING, CANCELLED, REFUNDED = ORDER_STATUSES = (
    "COMPLETED",
    "PENDING",
    "CANCELLED",
    "REFUNDED",
)


def by_order_month() -> Partition:
    """Return a partition spec with one partition per order month."""
    return by_period("order_date", "month")


def by_period(column: str, period: str) -> Partition:
    """Return a partition spec with one partition per day or month of a date column."""
    return Partition(
        f"{column.removesuffix('_date')}_{period}", period_label(column, period)
    )


def by_merge_period(spark: SparkSession) -> Partition:
    """Return the partition spec for a merge target. A correction rewrites at most its own order's partition."""
    return by_period("order_date", merge_period(spark))


def candidate_partitions(table: Table, df: DataFrame) -> set[str] | None:
    """Return the ``by_period`` partitions that may hold these orders: those for ``key_date``, plus the undated one.

    Return None, meaning no partition pruning, if ``df`` has no ``key_date`` column.
    """
    if "key_date" not in df.columns:
        return None
    return labels_of(
        df, by_period("key_date", table.partition.name.rpartition("_")[2]).label
    ) | {UNKNOWN_MONTH}


def build_order_rows(
    lines: DataFrame,
    rate: Column,
    run_time: datetime,
    extra_columns: Sequence[Column | str] = (),
    *,
    user_key: Column | None = None,
    product_key: Column | None = None,
) -> DataFrame:
    """Build one fact row per staged line, using the line's own category.

    Dimension keys default to hashes of the user and product ids, unless ``user_key`` or ``product_key`` is given.
    """
    return lines.select(
        surrogate_key("transaction_id").alias("order_master_id"),
        F.col("transaction_id").alias("source_transaction_id"),
        (surrogate_key("user_id") if user_key is None else user_key).alias(
            "user_master_id"
        ),
        (surrogate_key("product_id") if product_key is None else product_key).alias(
            "product_master_id"
        ),
        F.col("purchase_date").alias("order_date"),
        "payment_method",
        F.col("category").alias("product_category"),
        F.col("price").alias("original_price"),
        F.col("final_price").alias("original_final_price"),
        "discount_percentage",
        *[amount.alias(name) for name, amount in convert_amounts_to_gbp(rate).items()],
        F.lit(REPORTING_CURRENCY).alias("reporting_currency"),
        F.lit(COMPLETED).alias("order_status"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        F.col("loaded_at").alias("source_loaded_at"),
        instant(run_time).alias("dbt_processed_at"),
        instant(run_time).alias("dbt_updated_at"),
        *extra_columns,
    )


def get_dimension_keys(staged: DataFrame, entity: str) -> DataFrame:
    """Return the dimension keys derived from the staged lines, each with its earliest ``loaded_at``.

    ``entity`` is "user" or "product". Filter on ``loaded_at`` to get the dimension's keys as of an earlier time.
    """
    members = staged.groupBy(f"{entity}_id").agg(F.min("loaded_at").alias("loaded_at"))
    return members.select(
        surrogate_key(f"{entity}_id").alias(f"{entity}_master_id"), "loaded_at"
    )


def product_listings(staged: DataFrame) -> DataFrame:
    """Return the key columns of the product dimension, without its metrics."""
    listings = staged.select(
        F.col("product_id").alias("source_product_id"), "category"
    ).distinct()
    return listings.withColumn("product_master_id", surrogate_key("source_product_id"))


def nullify_orphan_keys(orders: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Set the foreign key to null where it has no matching dimension row. All orders are retained."""
    flagged = flag_key_exists(orders, dimension, key, "is_known")
    return flagged.withColumn(key, F.when(F.col("is_known"), F.col(key))).drop(
        "is_known"
    )


def build_orders_per_listing(
    staged: DataFrame,
    products: DataFrame,
    rate: Column,
    run_time: datetime,
    user_key: Column | None = None,
    *,
    own_products: bool = False,
    by_month: bool = False,
) -> DataFrame:
    """Build fact rows against the stored products. Orders fan out to one row per matching product row.

    Most products have a single row that agrees with their lines, so only the other products' lines are joined.
    Set ``own_products`` only if ``products`` was derived from ``staged``: product keys are then hashed after the join
    instead of being carried through it. ``by_month`` clusters the rows by month.
    """
    lookup_columns = ["category"] if own_products else ["category", "product_master_id"]
    listings = products.select(
        F.col("source_product_id").alias("product_id"), *lookup_columns
    )
    listing = F.struct(*lookup_columns).alias("listing")
    inconsistent_listings = _find_inconsistent_products(
        listings, None if own_products else staged
    ).join(listings, "product_id", "left")
    sales_counts = (
        products.select("source_product_id", "times_sold")
        if "times_sold" in products.columns
        else None
    )
    lines = sparse_lookup(
        staged,
        materialize(inconsistent_listings.select("product_id", listing)),
        ["product_id"],
        "left",
        sales_counts,
    )

    is_consistent = F.col("listing").isNull() & F.col("product_id").isNotNull()
    lines = lines.withColumn(
        "category",
        F.when(is_consistent, F.col("category")).otherwise(F.col("listing.category")),
    )
    product_key = F.when(F.col("product_id").isNotNull(), surrogate_key("product_id"))
    if not own_products:
        product_key = F.when(is_consistent, product_key).otherwise(
            F.col("listing.product_master_id")
        )
    if by_month:
        lines = cluster_lines_by_period(lines, "month")
    return build_order_rows(
        lines, rate, run_time, user_key=user_key, product_key=product_key
    )


def _find_inconsistent_products(
    listings: DataFrame, staged: DataFrame | None
) -> DataFrame:
    """Find products with multiple listings, or with a staged line that has no matching listing."""
    duplicate_products = (
        listings.groupBy("product_id")
        .count()
        .filter(F.col("count") > 1)
        .select("product_id")
    )
    if staged is None:
        return duplicate_products
    staged_listings = staged.select("product_id", "category").distinct()
    valid_listings = listings.filter(
        F.col("product_master_id") == surrogate_key("product_id")
    ).select(staged_listings.columns)
    return duplicate_products.union(
        staged_listings.join(valid_listings, staged_listings.columns, "anti").select(
            "product_id"
        )
    ).distinct()


def build_orders(
    staged: DataFrame,
    users: DataFrame,
    products: DataFrame,
    rate: Column,
    run_time: datetime,
    by_month: bool = False,
) -> DataFrame:
    """Build the fact table against both stored dimensions. Unmatched orders are kept with a null foreign key."""
    known_user_keys = users.select(
        encode_distinct_key(F.col("user_master_id")).alias("user_key")
    )
    user_key = surrogate_key("user_id")
    lines = flag_key_exists(
        staged.withColumn("user_key", pack_key(user_key)),
        known_user_keys,
        "user_key",
        "has_user",
    )
    return build_orders_per_listing(
        lines,
        products,
        rate,
        run_time,
        F.when(F.col("has_user"), user_key),
        by_month=by_month,
    )


def derive_orders(
    staged: DataFrame,
    rate: Column | None = None,
    run_time: datetime = YEAR_END_RUN,
    by_month: bool = False,
) -> DataFrame:
    """Return the same rows as ``build_orders`` with dimensions built from ``staged``, without computing their metrics.

    Omit ``rate`` if the GBP amounts aren't needed.
    """
    products = materialize(product_listings(staged).drop("product_master_id"))
    rate = null_rate() if rate is None else rate
    return build_orders_per_listing(
        staged, products, rate, run_time, own_products=True, by_month=by_month
    )


def read_orders(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = YEAR_END_RUN,
    by_month: bool = False,
) -> DataFrame:
    """Build the order fact table from the inputs in ``data_dir`` without publishing it."""
    rate = get_latest_rate(read_input(spark, data_dir, RATES))
    return derive_orders(read_staged(spark, data_dir), rate, run_time, by_month)
