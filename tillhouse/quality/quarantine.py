"""Quarantine invalid rows along with their failure reasons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import concat_matching_names
from tillhouse.models.staging import REQUIRED_COLUMNS, all_not_null
from tillhouse.operators.joins import flag_key_exists
from tillhouse.operators.routing import Destination, route_rows
from tillhouse.quality.checks import Check, Relationship, Unique
from tillhouse.sources.tables import Table

REJECTED_RAW_TABLE = "quality.rejected_raw_rows"
CLEAN_ORDERS_TABLE = "master.clean_orders"
QUARANTINED_ORDERS_TABLE = "quality.quarantined_orders"


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that staging drops, listing the required columns that are null in each."""
    missing_columns = concat_matching_names(
        {name: F.col(name).isNull() for name in REQUIRED_COLUMNS}
    )
    return raw.filter(~all_not_null()).withColumn("missing_columns", missing_columns)


def with_failed_tests(
    df: DataFrame, checks: Sequence[Check], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the names and count of each row's failed checks. Uniqueness checks are skipped as they are not row-level."""
    flagged, failures = df, {}
    for index, check in enumerate(checks):
        label = f"{check.column}:{check.name}"
        if isinstance(check, Relationship):
            parent_keys = parents[check.parent].select(
                check.parent_value().alias(check.column)
            )
            flagged = flag_key_exists(
                flagged, parent_keys, check.column, f"has_parent_{index}"
            )
            failures[label] = check.value().isNotNull() & ~F.col(f"has_parent_{index}")
        elif not isinstance(check, Unique):
            failures[label] = check.fails()
    failed_tests = F.col("failed_tests")
    return flagged.select(
        *df.columns,
        concat_matching_names(dict(sorted(failures.items()))).alias("failed_tests"),
    ).withColumn(
        "failure_count",
        F.when(failed_tests == "", 0).otherwise(F.size(F.split(failed_tests, ","))),
    )


def split_by_tests(
    df: DataFrame,
    checks: Sequence[Check],
    parents: Mapping[str, DataFrame],
    clean: Table,
    quarantine: Table,
) -> None:
    """Write rows that pass all row-level checks to ``clean`` and the rest to ``quarantine``."""
    checked = with_failed_tests(df, checks, parents)
    route_rows(
        checked,
        F.col("failure_count") > 0,
        good=Destination(clean, df.columns),
        bad=Destination(quarantine, checked.columns),
    )
