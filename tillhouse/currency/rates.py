"""Exchange rate lookups against a manually maintained rates table.

Rows containing nulls are ignored, and duplicates for a currency pair and date resolve to the highest rate, so
bad rate data never duplicates or drops a purchase.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import RATE_TYPE, convert_amount, fit
from tillhouse.operators.joins import lookup

SOURCE_CURRENCY = "USD"
REPORTING_CURRENCY = "GBP"

CURRENCY_PAIR_COLUMNS = ("currency_from", "currency_to")


def filter_valid_rates(
    rates_df: DataFrame, source: str | None = None, target: str | None = None
) -> DataFrame:
    """Drop rows containing nulls and optionally filter by ``source`` and ``target`` currency."""
    valid_df = rates_df.dropna()
    for column, code in zip(CURRENCY_PAIR_COLUMNS, (source, target)):
        if code is not None:
            valid_df = valid_df.filter(F.col(column) == code)
    return valid_df


def _latest_quote_agg() -> Column:
    return F.max(F.struct("effective_date", "rate"))


def get_latest_rates_by_pair(rates_df: DataFrame) -> DataFrame:
    """Return the latest rate for each currency pair, even if it is future-dated."""
    latest_df = (
        filter_valid_rates(rates_df)
        .groupBy(*CURRENCY_PAIR_COLUMNS)
        .agg(_latest_quote_agg().alias("newest"))
    )
    return latest_df.select(
        *CURRENCY_PAIR_COLUMNS, "newest.rate", "newest.effective_date"
    )


def get_latest_rate(
    rates_df: DataFrame, source: str = SOURCE_CURRENCY, target: str = REPORTING_CURRENCY
) -> Column:
    """Return the pair's latest rate (null if it has none) as a scalar subquery, which avoids a join."""
    return (
        filter_valid_rates(rates_df, source, target)
        .agg(_latest_quote_agg()["rate"])
        .scalar()
    )


def null_rate() -> Column:
    """Return a placeholder rate for when GBP amounts are not needed. Converted amounts will be null."""
    return F.lit(None).cast(RATE_TYPE)


def convert_amounts_to_gbp(rate: Column) -> dict[str, Column]:
    """Build a staged line item's GBP columns. The discount is the difference between the two rounded prices."""
    price = convert_amount("price", rate)
    final_price = convert_amount("final_price", rate)
    return {
        "price_gbp": price,
        "final_price_gbp": final_price,
        "discount_amount_gbp": fit(price - final_price),
    }


def with_effective_rate(
    df: DataFrame, rates_df: DataFrame, date_column: str = "purchase_date"
) -> DataFrame:
    """Add ``rate`` and ``rate_date`` with an as-of join: the latest rate on or before the row's date, or null.

    ``rates_df`` must hold a single pair, or ``df`` must have the ``CURRENCY_PAIR_COLUMNS`` that distinguish them.
    Rates are forward-filled to one row per day, but only for years that have a rate. Other years use the last
    day of the closest earlier year that has one. This turns the range join into an equi-join and keeps the
    lookup table small even if a year is mistyped.
    """
    years = sorted(
        row[0] for row in rates_df.select(F.year("effective_date")).distinct().collect()
    )
    deduplicated_df = rates_df.groupBy(
        *CURRENCY_PAIR_COLUMNS, F.col("effective_date").alias("rate_date")
    ).agg(F.max("rate").alias("rate"))
    valid_until = F.date_sub(
        F.lead("rate_date").over(
            Window.partitionBy(*CURRENCY_PAIR_COLUMNS).orderBy("rate_date")
        ),
        1,
    )
    start_date = F.greatest("rate_date", F.make_date("year", F.lit(1), F.lit(1)))
    end_date = F.least("until", _year_end(F.col("year")))
    currency_keys = [name for name in CURRENCY_PAIR_COLUMNS if name in df.columns]
    daily_rates_df = (
        deduplicated_df.withColumn("until", valid_until)
        .withColumn("year", F.explode(F.lit(years).cast("array<int>")))
        .filter(start_date <= end_date)
        .select(
            *currency_keys,
            "rate",
            "rate_date",
            F.explode(F.sequence(start_date, end_date)).alias("rate_day")
        )
    )
    rate_year = F.coalesce(
        *[F.when(F.year(date_column) >= year, year) for year in reversed(years)],
        F.lit(None).cast("int")
    )
    keyed_df = df.withColumn("rate_day", F.least(date_column, _year_end(rate_year)))
    with_rate_df = lookup(
        keyed_df, daily_rates_df, [*currency_keys, "rate_day"], grows_with_data=False
    )
    return with_rate_df.select(*df.columns, "rate", "rate_date")


def _year_end(year: Column) -> Column:
    return F.make_date(year, F.lit(12), F.lit(31))


def with_rate_to_gbp(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the direct ``rate`` from each row's ``currency`` to GBP as of its purchase date. GBP rows get 1."""
    currency = F.col("currency")
    with_rate_df = with_effective_rate(
        df.withColumn("currency_from", currency),
        filter_valid_rates(rates_df, target=REPORTING_CURRENCY),
    )
    rate = F.when(currency == REPORTING_CURRENCY, F.lit(1).cast(RATE_TYPE)).otherwise(
        F.col("rate")
    )
    return with_rate_df.select(*df.columns, rate.alias("rate"))
