"""Mask user IDs in the raw tables and record audit evidence for each deletion request."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalise
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import (
    agg_following,
    prepare_ordered_groups,
    with_running_aggregates,
)
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.scratch import materialize
from tillhouse.sources.inputs import PURCHASES, REGIONAL_PURCHASES, STATUS_EVENTS
from tillhouse.sources.warehouse import Warehouse

EVIDENCE_TABLE = "privacy.masking_evidence"

# Maps each raw table containing user IDs to its row count column in the evidence table.
EVIDENCE_COLUMNS = {
    PURCHASES: "raw_rows",
    REGIONAL_PURCHASES: "regional_rows",
    STATUS_EVENTS: "event_rows",
}

_USER_KEY = ("clean_id",)


class IncompleteMaskingError(RuntimeError):
    """Raised when a masked copy still contains an ID to be deleted, or its row count differs from the source."""


def _with_clean_id(df: DataFrame) -> DataFrame:
    return df.withColumn("clean_id", normalise("user_id"))


def mask_sources(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    """Write, validate and publish a masked copy of each raw table, then store and return the audit evidence."""
    requests = _with_clean_id(requests).select("request_id", "clean_id", "requested_at")
    requested_ids = materialize(
        requests.select(*_USER_KEY, F.lit(True).alias("is_requested"))
        .dropna()
        .distinct()
    )

    def flag_requested(df: DataFrame) -> DataFrame:
        return lookup(_with_clean_id(df), requested_ids, _USER_KEY)

    def validate(name: str, masked: DataFrame) -> None:
        row_count, exposed = (
            flag_requested(masked).agg(F.count("*"), F.count("is_requested")).first()
        )
        if exposed or row_count != sources[name].count():
            raise IncompleteMaskingError(
                f"{name}: the copy has {row_count} rows, {exposed} of them of requested users"
            )

    def mask_table(name: str) -> DataFrame:
        flagged = flag_requested(sources[name])
        masked = flagged.withColumn(
            "user_id", F.when(F.col("is_requested").isNull(), F.col("user_id"))
        )
        warehouse.table(f"masked.{name}").replace(
            masked.select(sources[name].columns), partial(validate, name)
        )
        return flagged.filter("is_requested")

    matched_dfs = run_concurrently(
        warehouse.spark, *[partial(mask_table, name) for name in sources]
    )
    matches = {EVIDENCE_COLUMNS[name]: df for name, df in zip(sources, matched_dfs)}
    return warehouse.table(EVIDENCE_TABLE).replace(_build_evidence(requests, matches))


def _build_evidence(requests: DataFrame, matches: Mapping[str, DataFrame]) -> DataFrame:
    """For each request, count the user's rows per table and the rows loaded after the request.

    The output contains no user IDs. Loads and requests are unioned into one timeline per user to avoid
    joining each request to every matching row.
    """
    load_events = [
        df.select(
            *_USER_KEY,
            F.col("loaded_at").alias("moment"),
            F.lit(column).alias("found_in"),
        )
        for column, df in matches.items()
    ]
    request_events = requests.withColumnRenamed("requested_at", "moment")
    timeline = materialize(
        union_all([*load_events, request_events.dropna()])
        .groupBy(*_USER_KEY, "moment")
        .agg(
            F.count("request_id").alias("requests"),
            F.count("found_in").alias("rows"),
            *[
                F.count_if(F.col("found_in") == column).alias(column)
                for column in matches
            ],
        )
    )
    user_totals = timeline.groupBy(*_USER_KEY).agg(
        *[F.sum(column).alias(column) for column in ["rows", *matches]]
    )
    ordered = prepare_ordered_groups(timeline, _USER_KEY, ["moment"])
    post_request_counts = materialize(
        with_running_aggregates(
            ordered,
            _USER_KEY,
            ["moment"],
            {"rows_after_request": agg_following(F.sum, "rows")},
        )
        .filter(F.col("requests") > 0)
        .select(*_USER_KEY, "moment", "rows_after_request")
    )
    outcome = (
        F.when(F.col("clean_id").isNull(), "NO_USER_ID")
        .when(F.col("rows") > 0, "MASKED")
        .otherwise("NOT_FOUND")
    )
    return lookup(
        lookup(request_events, user_totals, _USER_KEY),
        post_request_counts,
        [*_USER_KEY, "moment"],
    ).select(
        "request_id",
        *[
            F.zeroifnull(column).alias(column)
            for column in [*matches, "rows_after_request"]
        ],
        outcome.alias("outcome"),
    )
