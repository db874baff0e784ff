"""Standardise values through a mapping table, so a new source value needs only a new row rather than a release."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.text import normalise
from tillhouse.models.staging import all_not_null, stage
from tillhouse.operators.joins import lookup

MAPPED_FIELDS = ("category", "payment_method")


def stage_with_mappings(
    raw: DataFrame, mappings: DataFrame, run_time: datetime
) -> DataFrame:
    """Stage raw lines using only the codes in ``mappings``. Conflicting entries resolve to the minimum code."""
    for field in MAPPED_FIELDS:
        codes = (
            mappings.dropna()
            .filter(F.col("field_name") == field)
            .groupBy(F.col("source_value").alias(field))
            .agg(F.min("standard_value").alias(f"{field}_code"))
        )
        raw = lookup(raw, codes, [field], grows_with_data=False)
    return stage(
        raw,
        run_time,
        category_code=F.col("category_code"),
        payment_code=F.col("payment_method_code"),
    )


def find_unmapped(raw: DataFrame, mappings: DataFrame) -> DataFrame:
    """Find raw values missing from ``mappings``, suggesting a code where an entry differs only in case or spaces."""
    valid_mappings = mappings.dropna()
    value_stats = (
        raw.filter(all_not_null())
        .unpivot(
            ["final_price_rs", "loaded_at"],
            list(MAPPED_FIELDS),
            "field_name",
            "source_value",
        )
        .filter(F.col("source_value").isNotNull())
        .groupBy("field_name", "source_value")
        .agg(
            F.count("*").alias("row_count"),
            total("final_price_rs").alias("amount"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )
    normalised_value = normalise("source_value").alias("loose_value")
    suggestions = valid_mappings.groupBy("field_name", normalised_value).agg(
        F.min("standard_value").alias("suggested_value")
    )
    return (
        value_stats.join(valid_mappings, ["field_name", "source_value"], "anti")
        .select("*", normalised_value)
        .join(suggestions, ["field_name", "loose_value"], "left")
        .select(*value_stats.columns, "suggested_value")
    )
