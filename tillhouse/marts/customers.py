"""Customer marts: RFM scores, cohort retention and segment analysis."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.models.staging import filter_dated_transactions
from tillhouse.operators.quantiles import exact_quantiles

_QUINTILES = {f"fifth_{k}": Fraction(k, 5) for k in range(1, 5)}


def compute_rfm_metrics(users: DataFrame, today: date) -> DataFrame:
    """Compute recency, frequency and monetary value for every user with a dated purchase."""
    recency = F.greatest(F.datediff(F.lit(today), "last_purchase_date"), F.lit(0))
    return users.filter(F.col("last_purchase_date").isNotNull()).select(
        "user_master_id",
        "customer_segment",
        recency.alias("recency_days"),
        "total_orders",
        "lifetime_value",
    )


def score_rfm(rfm_df: DataFrame) -> DataFrame:
    """Score materialized ``compute_rfm_metrics`` output from 1 to 5, by the share of users who rank strictly lower.

    At least k/5 of users rank lower if and only if the value exceeds the k-th quintile, so four cutoffs per
    metric replace a global ranking.
    """
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("lifetime_value"),
    }
    unpivoted = rfm_df.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = exact_quantiles(unpivoted, ["score"], "merit", _QUINTILES)
    cutoff_aggs = [
        F.max(F.when(F.col("score") == name, F.struct(*_QUINTILES))).alias(name)
        for name in metrics
    ]

    def score_metric(name: str) -> Column:
        return 1 + sum(
            (metrics[name] > F.col("cuts")[name][quintile]).cast("int")
            for quintile in _QUINTILES
        )

    with_cutoffs = rfm_df.withColumn(
        "cuts", quintiles.agg(F.struct(*cutoff_aggs)).scalar()
    )
    return with_cutoffs.select(
        *rfm_df.columns, *[score_metric(name).alias(name) for name in metrics]
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute retention and revenue by cohort month and months since first purchase.

    Purchases are pre-aggregated by user and month, so even a shared account adds only one row per month to a window.
    """
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_users = F.first("active_users").over(cohort_window)
    return (
        filter_dated_transactions(transactions)
        .groupBy("user_id", "order_month")
        .agg(total("final_price").alias("spent"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("order_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"), total("spent").alias("revenue_usd"))
        .select(
            "cohort_month",
            "months_since",
            cohort_users.alias("cohort_users"),
            "active_users",
            (F.col("active_users") / cohort_users).alias("retention"),
            "revenue_usd",
            F.sum("revenue_usd")
            .over(cohort_window)
            .cast(TOTAL_TYPE)
            .alias("cumulative_revenue_usd"),
        )
    )


def revenue_by_segment(transactions: DataFrame, user_history: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by the buyer's segment as of the purchase date and their current segment.

    Purchases are pre-aggregated by user and day to avoid skew in the join. A user has at most one version
    per snapshot run.
    """
    version = F.struct("dbt_valid_from", "dbt_valid_to", "customer_segment")
    segments = user_history.groupBy(F.col("source_user_id").alias("user_id")).agg(
        F.collect_list(version).alias("versions")
    )
    purchase_ts = F.col("purchase_date").cast("timestamp_ntz")

    def find_segment(is_valid) -> Column:
        return F.coalesce(
            F.get(F.filter("versions", is_valid), 0).customer_segment, F.lit("UNKNOWN")
        )

    purchase_segment = find_segment(
        lambda v: (v.dbt_valid_from <= purchase_ts)
        & (v.dbt_valid_to.isNull() | (purchase_ts < v.dbt_valid_to))
    )
    current_segment = find_segment(lambda v: v.dbt_valid_to.isNull())
    return (
        filter_dated_transactions(transactions)
        .groupBy("user_id", "order_month", "purchase_date")
        .agg(F.count("*").alias("purchases"), total("final_price").alias("spent"))
        .join(segments, "user_id", "left")
        .groupBy(
            "order_month",
            purchase_segment.alias("segment_then"),
            current_segment.alias("segment_now"),
        )
        .agg(
            F.sum("purchases").alias("transactions"),
            F.count_distinct("user_id").alias("buyers"),
            total("spent").alias("revenue_usd"),
        )
    )


def count_segment_moves(user_history: DataFrame) -> DataFrame:
    """Count users per run and segment transition. New users have a null ``from_segment``.

    A user has at most one version per snapshot run, so the window partition is small even for a shared account.
    """
    previous_segment = F.lag("customer_segment").over(
        Window.partitionBy("source_user_id").orderBy("dbt_valid_from")
    )
    return (
        user_history.select(
            F.col("dbt_valid_from").alias("run_time"),
            previous_segment.alias("from_segment"),
            F.col("customer_segment").alias("to_segment"),
        )
        .filter(~F.col("to_segment").eqNullSafe(F.col("from_segment")))
        .groupBy("run_time", "from_segment", "to_segment")
        .agg(F.count("*").alias("users"))
    )
