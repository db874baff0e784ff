"""Iterative three-sigma clipping of list prices.

A 100x outlier inflates the standard deviation enough to mask a 10x outlier, so clipping is repeated until
it converges. The mean and standard deviation can be derived from a few sums, and each round only removes
the lowest and highest prices. One Spark pass therefore reduces each product, whatever its row count, to its
sums and two tails, and iterates on those. Another pass is only needed when an entire tail is clipped.
"""

import sys
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.scratch import materialize

# Serialise ``_clip_product`` with the task so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGMAS = 3

_PRODUCT_KEY = ("product_id",)

# Cents are split into two nine-digit halves before squaring, so the sums of squares cannot overflow.
_SPLIT_BASE = 10**9

# Up to this many cents, double-precision rounding errors stay far below one cent.
_DOUBLE_EXACT_LIMIT = 10**10

_CLIP_RESULT_SCHEMA = pa.schema(
    {
        "product_id": pa.string(),
        "rounds": pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()})),
        "is_settled": pa.bool_(),
        "kept_rows": pa.int64(),
        "kept_mean_price": pa.float64(),
    }
)


def clip_prices(transactions: DataFrame, tail_size: int = 1000) -> DataFrame:
    """Return outlier transactions with their removal round and their product's remaining row count and mean price.

    ``tail_size`` is the number of distinct prices per tail in each pass. It affects only the number of passes.
    """
    lines = materialize(transactions.select("transaction_id", "product_id", "price"))
    lines = lines.withColumn("cents", (F.col("price") * 100).cast("long"))
    candidates = materialize(_find_candidate_products(lines))
    price_counts = (
        lookup(lines, candidates, _PRODUCT_KEY, "semi")
        .groupBy("product_id", "cents")
        .agg(F.count("*").alias("sales"))
    )
    prices = materialize(price_counts)
    results = _clip_pass(prices, candidates, tail_size)
    converged = [results.where("is_settled")]
    while not (
        unconverged := results.where(~F.col("is_settled")).select(
            "product_id", "rounds"
        )
    ).isEmpty():
        remaining = lookup(prices, unconverged, _PRODUCT_KEY, "inner").where(
            _removal_round() == 0
        )
        prices = materialize(remaining.drop("rounds"))
        results = _clip_pass(prices, unconverged, tail_size)
        converged.append(results.where("is_settled"))
    return (
        lookup(lines, union_all(converged), _PRODUCT_KEY, "inner")
        .withColumn("removed_in_round", _removal_round())
        .where(F.col("removed_in_round") > 0)
        .select(
            "transaction_id",
            "product_id",
            "price",
            "removed_in_round",
            "kept_rows",
            "kept_mean_price",
        )
    )


def _removal_round() -> Column:
    """Return the 1-based index of the first round whose bounds exclude the price, or 0 if none does."""
    in_bounds = F.transform(
        "rounds", lambda bounds: F.col("cents").between(bounds.low, bounds.high)
    )
    return F.array_position(in_bounds, False).cast("int")


def _find_candidate_products(lines: DataFrame) -> DataFrame:
    """Return the few products that may have outliers in the first round. Uses doubles with a wide safety margin."""
    cents = F.col("cents").cast("double")
    max_deviation = F.greatest(F.max(cents) - F.avg(cents), F.avg(cents) - F.min(cents))
    is_candidate = (max_deviation > (SIGMAS - 0.25) * F.stddev_samp(cents)) | (
        F.max(F.abs(cents)) > _DOUBLE_EXACT_LIMIT
    )
    return (
        lines.groupBy("product_id")
        .agg(is_candidate.alias("is_suspect"))
        .where("is_suspect")
        .select("product_id")
    )


def _clip_pass(prices: DataFrame, candidates: DataFrame, tail_size: int) -> DataFrame:
    """Run one clipping pass on the price histograms of ``candidates``. Return the products clipped at least once."""
    upper = F.expr(f"cents div {_SPLIT_BASE}")
    lower = F.col("cents") % _SPLIT_BASE
    terms = {
        "n": 1,
        "sum": F.col("cents"),
        "upper": upper * upper,
        "mixed": upper * lower,
        "lower": lower * lower,
    }
    sums = prices.groupBy("product_id").agg(
        F.count("*").alias("prices"),
        *[
            F.sum(F.col("sales").cast("decimal(18,0)") * term).alias(name)
            for name, term in terms.items()
        ],
    )
    # Spark applies rank limits of up to 1,000 before the shuffle, so no task receives all prices of a hot product.
    tail_prices = union_all(
        prices.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("product_id").orderBy(sort_order)),
        ).where(F.col("rank") <= tail_size)
        for sort_order in (F.asc("cents"), F.desc("cents"))
    )
    tails = tail_prices.groupBy("product_id").agg(
        F.sort_array(F.collect_set(F.array("cents", "sales"))).alias("tails")
    )
    products = sums.join(candidates, "product_id").join(tails, "product_id")
    return materialize(
        products.mapInArrow(_clip_batches, from_arrow_schema(_CLIP_RESULT_SCHEMA))
    )


def _clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if results := [
            result
            for result in map(_clip_product, batch.to_pylist())
            if result["rounds"]
        ]:
            yield pa.RecordBatch.from_pylist(results, _CLIP_RESULT_SCHEMA)


def _clip_product(product: dict) -> dict:
    """Clip one product's prices using integer arithmetic, until convergence or until a tail is exhausted."""
    n, total = int(product["n"]), int(product["sum"])
    sum_squares = (
        int(product["upper"]) * _SPLIT_BASE + 2 * int(product["mixed"])
    ) * _SPLIT_BASE + int(product["lower"])
    tail_prices, rounds = product["tails"], product.get("rounds", [])
    middle = len(tail_prices) // 2
    tail_boundaries = (
        tail_prices[middle - 1 : middle + 1]
        if product["prices"] > len(tail_prices)
        else []
    )
    tails_sufficient = True
    while n > 1 and tails_sufficient:
        # Keep a price x if |n x - total| <= threshold, i.e. the three-sigma rule with both sides multiplied by n.
        threshold = isqrt(SIGMAS**2 * n * (n * sum_squares - total * total) // (n - 1))
        low, high = -((threshold - total) // n), (total + threshold) // n
        outliers = [
            (cents, sales) for cents, sales in tail_prices if not low <= cents <= high
        ]
        if not outliers:
            break
        rounds.append({"low": low, "high": high})
        tails_sufficient = all(low <= cents <= high for cents, _ in tail_boundaries)
        tail_prices = [
            (cents, sales) for cents, sales in tail_prices if low <= cents <= high
        ]
        for cents, sales in outliers:
            n = n - sales
            total = total - sales * cents
            sum_squares = sum_squares - sales * cents * cents
    return {
        "product_id": product["product_id"],
        "rounds": rounds,
        "is_settled": tails_sufficient,
        "kept_rows": n,
        "kept_mean_price": total / (100 * n),
    }
