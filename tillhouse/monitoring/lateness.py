"""Late-arriving data: the delay between a purchase and its first load into the warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.staging import filter_dated_transactions


def arrival_delays(transactions: DataFrame) -> DataFrame:
    """Bucket each order month's transactions by days until first load, and compute the 99th percentile delay.

    The percentile is exact. It is computed from a histogram with one row per month and day of delay.
    """
    delay, count = F.col("delay"), F.col("count")
    delay_days = F.datediff(
        F.col("first_loaded_at").cast("date"), "purchase_date"
    ).alias("delay")
    month_window = Window.partitionBy("order_month")
    non_early_count = F.sum(F.when(delay >= 0, count))
    reaches_p99 = (
        non_early_count.over(month_window.orderBy(delay)) * 100
        >= non_early_count.over(month_window) * 99
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        filter_dated_transactions(transactions)
        .groupBy("order_month", delay_days)
        .count()
        .withColumn("covers_99", reaches_p99)
        .groupBy("order_month")
        .agg(
            F.sum(count).alias("transactions"),
            count_where(delay < 0).alias("early"),
            count_where(delay.between(0, 1)).alias("on_time"),
            count_where(delay.between(2, 7)).alias("within_week"),
            count_where(delay.between(8, 30)).alias("within_month"),
            count_where(delay > 30).alias("later"),
            F.min(F.when(F.col("covers_99"), delay)).alias("p99_delay_days"),
            F.max(F.when(delay >= 0, delay)).alias("max_delay_days"),
        )
    )
