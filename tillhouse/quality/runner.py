"""Runner for data quality test suites."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.grading import ERROR, PASS, WARN
from tillhouse.functions.keys import encode_distinct_key
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.operators.joins import flag_key_exists
from tillhouse.quality.checks import (
    AcceptedValues,
    Check,
    Condition,
    Relationship,
    Suite,
    Unique,
)
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

RESULTS_TABLE = "quality.test_results"


class _Test(NamedTuple):
    id: str
    model: str
    check: Check


class CheckRunResult(NamedTuple):
    """The stored results of a test run, and whether any test has error status."""

    results: DataFrame
    failed: bool


def run_checks(models: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Run the suite and return one result row per test.

    Each model is scanned twice regardless of its test count: once for all condition and relationship checks, which
    need no row shuffle, and once for the columns that need value counts. All models share one shuffle for those counts.
    """
    model_checks = [
        (model, check) for model, checks in suite.items() for check in checks
    ]
    required_models = {
        *suite,
        *[check.parent for _, check in model_checks if isinstance(check, Relationship)],
    }
    if unknown_models := sorted(required_models - models.keys()):
        raise ValueError(
            f"tests name the unknown models {unknown_models}; there are {', '.join(models)}"
        )
    tests = [_Test(f"t{index}", *entry) for index, entry in enumerate(model_checks)]
    spark = next(iter(models.values())).sparkSession
    test_metadata_df = literal_frame(
        spark,
        [
            (t.id, t.model, t.check.column, t.check.name, t.check.severity)
            for t in tests
        ],
        "id string, model string, column_name string, test_name string, severity string",
    )
    failure_count_dfs = [
        *_count_failing_rows(
            models, [t for t in tests if isinstance(t.check, (Condition, Relationship))]
        ),
        *_count_failing_values(
            models,
            [t for t in tests if not isinstance(t.check, (Condition, Relationship))],
        ),
    ]
    return (
        test_metadata_df.join(union_all(failure_count_dfs), "id", "left")
        .withColumn("failures", F.zeroifnull("failures"))
        .withColumn(
            "status", F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
        )
        .drop("id")
    )


def _group_by_model(tests: list[_Test]) -> dict[str, list[_Test]]:
    return {
        model: [t for t in tests if t.model == model]
        for model in dict.fromkeys(t.model for t in tests)
    }


def _count_failing_rows(
    models: Mapping[str, DataFrame], tests: list[_Test]
) -> Iterator[DataFrame]:
    for model, model_tests in _group_by_model(tests).items():
        df, failure_conditions = models[model], []
        for test_id, _, check in model_tests:
            if isinstance(check, Relationship):
                key_col = f"{test_id}_value"
                exists_col = f"{test_id}_is_known"
                parent_keys_df = models[check.parent].select(
                    check.parent_value().cast("string").alias(key_col)
                )
                df = flag_key_exists(
                    df.withColumn(key_col, check.value()),
                    parent_keys_df,
                    key_col,
                    exists_col,
                )
                failure_conditions.append(
                    F.col(key_col).isNotNull() & ~F.col(exists_col)
                )
            else:
                failure_conditions.append(check.fails())
        counts_df = df.agg(
            F.array(*map(F.count_if, failure_conditions)).alias("counts")
        )
        yield counts_df.select(
            F.explode(
                F.map_from_arrays(F.lit([t.id for t in model_tests]), "counts")
            ).alias("id", "failures")
        )


def _count_failing_values(
    models: Mapping[str, DataFrame], tests: list[_Test]
) -> list[DataFrame]:
    if not tests:
        return []
    unpivoted_dfs = [
        models[model]
        .select([t.check.value().alias(t.id) for t in model_tests])
        .unpivot([], None, "id", "value")
        for model, model_tests in _group_by_model(tests).items()
    ]
    is_unique_test = F.col("id").isin(
        [t.id for t in tests if isinstance(t.check, Unique)]
    )
    value = F.col("value")
    counts_df = (
        union_all(unpivoted_dfs)
        .filter(value.isNotNull())
        .groupBy("id", encode_distinct_key(value))
        .count()
    )
    return [
        counts_df.groupBy("id").agg(
            F.count_if(~is_unique_test | (F.col("count") > 1)).alias("failures")
        )
    ]


def record_results(
    table: Table, results_df: DataFrame, run_time: datetime
) -> CheckRunResult:
    """Write one result row per test along with the overall pass/fail status. Only errors fail the run."""
    results = results_df.collect()
    for result in results:
        if result.status != PASS:
            level = logging.WARNING if result.status == WARN else logging.ERROR
            qualified_column = f"{result.model}.{result.column_name}"
            log.log(
                level,
                "%s on %s: %d failures",
                result.test_name,
                qualified_column,
                result.failures,
            )
    failed = any(result.status == ERROR for result in results)
    run_status = "failed" if failed else "passed"
    log.log(
        logging.ERROR if failed else logging.INFO,
        "run of %d data tests %s",
        len(results),
        run_status,
    )
    output_df = literal_frame(table.spark, results, results_df.schema.toDDL()).coalesce(
        1
    )
    return CheckRunResult(
        table.replace(output_df, verdict=run_status, run_time=run_time), failed
    )


def has_failed(table: Table) -> bool:
    """Return whether the latest run stored by ``record_results`` failed."""
    return table.properties()["verdict"] == "failed"


def failures_by_day(
    df: DataFrame, checks: Sequence[Check], loaded_at_col: str = "loaded_at"
) -> DataFrame:
    """Count failing rows by load date for each row-level test, omitting dates on which the test passes."""
    row_level_checks = [
        check for check in checks if isinstance(check, (Condition, AcceptedValues))
    ]
    result_structs = [
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("test_name"),
            F.lit(check.severity).alias("severity"),
            F.count_if(check.fails()).alias("failing_rows"),
        )
        for check in row_level_checks
    ]
    return (
        df.groupBy(F.col(loaded_at_col).cast("date").alias("load_day"))
        .agg(
            F.count("*").alias("tested_rows"),
            F.array(*result_structs).alias("outcomes"),
        )
        .select("load_day", F.inline("outcomes"), "tested_rows")
        .filter(F.col("failing_rows") > 0)
        .withColumn("failure_rate", F.col("failing_rows") / F.col("tested_rows"))
    )
