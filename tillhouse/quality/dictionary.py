"""Data dictionary combining declared column descriptions with profiling statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.declarations import TableContract


def describe_columns(contract: TableContract, df: DataFrame) -> DataFrame:
    """Return one profile row per column, computed in a single pass without shuffling the input rows.

    Min and max are omitted for string columns, so the dictionary exposes no IDs and is safe to share.
    """

    def format_bound(value: Column, data_type: str) -> Column:
        return (F.lit(None) if data_type == "string" else value).cast("string")

    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.lit(description).alias("meaning"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            format_bound(F.min(name), data_type).alias("lowest"),
            format_bound(F.max(name), data_type).alias("highest"),
        )
        for name, (data_type, description) in contract.columns.items()
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.lit(contract.name).alias("model"), F.inline("columns")
    )
