"""Sketch-based approximations of expensive metrics, for frequent refreshes.

Distinct counts use theta sketches. A sketch is exact until it holds ``2 ** sketch_bits`` values and then keeps
the smallest hashes, so its estimate doesn't depend on row order, partitioning or duplicates.
Sketches skip empty strings, which is why ids are hashed first.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_CATEGORIES = "ALL"

_PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_product_reach(staged: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate distinct sales and customers per product and category, with a single shuffle of sketches."""

    def estimate_distinct(column: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(column), sketch_bits)
        )

    return staged.groupBy(
        F.col("product_id").alias("source_product_id"), "category"
    ).agg(
        F.count("*").alias("staged_rows"),
        estimate_distinct("transaction_id").alias("times_sold_estimate"),
        estimate_distinct("user_id").alias("unique_customers_estimate"),
    )


def estimate_rolling_buyers(
    staged: DataFrame,
    first_day: date,
    last_day: date,
    window_days: int = 30,
    sketch_bits: int = 13,
) -> DataFrame:
    """Estimate distinct buyers over the trailing ``window_days`` for each report day, per category and overall.

    Rows are pre-aggregated into daily sketches, and a sliding window then merges one sketch per calendar day.
    """
    purchase_date = F.col("purchase_date")
    report_day = F.col("report_day")
    report_days = F.sequence(
        purchase_date,
        F.least(F.date_add(purchase_date, window_days - 1), F.lit(last_day)),
    )
    trailing_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date(report_day))
        .rangeBetween(1 - window_days, 0)
    )
    sketch_union = F.theta_union_agg("buyers", sketch_bits)
    return (
        staged.filter(
            purchase_date.between(first_day - timedelta(days=window_days - 1), last_day)
        )
        .groupBy(purchase_date, "category")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("user_id"), sketch_bits).alias("buyers"),
        )
        .withColumn("category", F.explode(F.array("category", F.lit(ALL_CATEGORIES))))
        .withColumn("report_day", F.explode(report_days))
        # Add a day's row count to every window that contains it, but keep its sketch only on the day itself.
        .withColumn("buyers", F.when(report_day == purchase_date, F.col("buyers")))
        .groupBy(report_day, "category")
        .agg(F.sum("rows").alias("window_rows"), sketch_union.alias("buyers"))
        .withColumn(
            "buyers_estimate",
            F.theta_sketch_estimate(sketch_union.over(trailing_window)),
        )
        .filter(report_day >= F.lit(first_day))
        .drop("buyers")
    )


def estimate_price_quantiles(staged: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate final price quantiles per load month and category, with a rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "final_price", list(_PRICE_QUANTILES.values()), accuracy
    )
    load_month = F.trunc(F.col("loaded_at").cast("date"), "month").alias("load_month")
    return staged.groupBy(load_month, "category").agg(
        F.count("*").alias("row_count"),
        *[estimates[i].alias(name) for i, name in enumerate(_PRICE_QUANTILES)]
    )


def find_heavy_hitters(staged: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find users and products with at least ``1 / inverse_support`` of all rows, without shuffling the other ids.

    A frequent-items sketch with ``2 * inverse_support`` counters has no false negatives. A second pass counts
    its candidates.
    """
    ids = staged.select(
        F.col("user_id").alias("user"), F.col("product_id").alias("product")
    )
    candidates = ids.freqItems(ids.columns, support=1 / (2 * inverse_support)).first()
    # Group non-candidate ids under null, so that the total is computed in the same pass.
    candidate_cols = {
        name: F.when(F.col(name).isin(items), F.col(name))
        for name, items in zip(ids.columns, candidates)
    }
    return (
        ids.withColumns(candidate_cols)
        .unpivot([], ids.columns, "entity", "clean_id")
        .groupBy("entity", "clean_id")
        .agg(F.count("*").alias("rows_estimate"))
        .withColumn(
            "total_rows", F.sum("rows_estimate").over(Window.partitionBy("entity"))
        )
        .filter(
            F.col("clean_id").isNotNull()
            & (F.col("rows_estimate") * inverse_support >= F.col("total_rows"))
        )
    )
