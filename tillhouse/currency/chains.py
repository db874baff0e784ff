"""Cross rates for currencies that convert to GBP only through intermediate currencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.currency.rates import REPORTING_CURRENCY, get_latest_rates_by_pair
from tillhouse.functions.money import total
from tillhouse.operators.scratch import materialize


def find_shortest_rate_chains(
    rates_df: DataFrame, target: str = REPORTING_CURRENCY
) -> DataFrame:
    """Return each currency's shortest chain of latest rates to ``target``, as ``codes`` and a combined ``rate``.

    Runs a breadth-first search backwards from the target, one hop per iteration. Ties go to the chain whose
    codes sort first. Each currency is visited only once, so the search terminates even if there are cycles.
    """
    edges_df = materialize(
        get_latest_rates_by_pair(rates_df).select(
            "currency_from",
            F.col("currency_to").alias("currency"),
            F.col("rate").cast("double").alias("step"),
        )
    )
    visited_df = frontier_df = rates_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(target).alias("currency"),
        F.lit([target]).alias("codes"),
        F.lit(1.0).alias("rate"),
    )
    extended_chain = F.struct(
        F.array_prepend("codes", F.col("currency_from")).alias("codes"),
        (F.col("step") * F.col("rate")).alias("rate"),
    )
    while True:
        frontier_df = materialize(
            edges_df.join(frontier_df, "currency")
            .groupBy("currency_from")
            .agg(F.min(extended_chain).alias("best"))
            .select(F.col("currency_from").alias("currency"), "best.*")
            .join(visited_df.select("currency"), "currency", "anti")
        )
        if frontier_df.isEmpty():
            return visited_df
        visited_df = visited_df.unionByName(frontier_df)


def convert_revenue_via_chains(
    regional_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Sum regional revenue per currency and convert it to GBP using the shortest rate chain."""
    revenue_df = (
        regional_df.filter(F.col("currency").isNotNull())
        .groupBy("currency")
        .agg(
            F.count("*").alias("row_count"), total("final_price").alias("amount_local")
        )
    )
    return revenue_df.join(
        find_shortest_rate_chains(rates_df), "currency", "left"
    ).select(
        *revenue_df.columns,
        F.array_join("codes", ">").alias("chain"),
        (F.array_size("codes") - 1).alias("hops"),
        F.col("rate").alias("rate_to_gbp"),
        (F.col("amount_local") * F.col("rate")).alias("amount_gbp"),
    )
