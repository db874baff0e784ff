"""Compare two builds of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.merge import side_by_side


def find_possibly_changed_keys(
    stored: DataFrame, candidates: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return keys that are missing from one side or have a candidate row that differs from the stored row.

    ``is_stored`` flags the keys present in ``stored``. For keys not returned, the stored row is correct whichever
    candidate is selected. Only the key and a 128-bit hash of each row are shuffled.
    """
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    hash_columns = {
        name: F.xxhash64(F.lit(name), *hash_inputs) for name in ("high", "low")
    }

    def hash_rows(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.withColumns(hash_columns).select(
            key, *hash_columns, F.lit(is_stored).alias("side")
        )

    high_matches, low_matches, is_one_sided = (
        F.min(name) == F.max(name) for name in (*hash_columns, "side")
    )
    row_hashes = hash_rows(stored, True).unionByName(hash_rows(candidates, False))
    compared = row_hashes.groupBy(key).agg(
        F.max("side").alias("is_stored"),
        (high_matches & low_matches & ~is_one_sided).alias("agree"),
    )
    return compared.filter(~F.col("agree")).drop("agree")


def count_differences(
    stored: DataFrame, expected: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count mismatched rows per column and report the smallest mismatched key as an example.

    Both tables must have one row per key. Comparisons are null-safe. A key present in only one table counts as a
    mismatch in the key column.
    """
    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    mismatch_conditions = {key: ~in_both} | {
        name: in_both & ~old[name].eqNullSafe(new[name]) for name in columns
    }
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("compared_rows"),
            F.count_if(condition).alias("differing_rows"),
            F.min(F.when(condition, F.col(key))).alias("example_key"),
        )
        for name, condition in mismatch_conditions.items()
    ]
    joined = side_by_side(stored.select(key, *columns), expected, key)
    return joined.agg(F.array(*column_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )
