"""Tests that data quality checks detect seeded defects and that the reports describe them."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import RUN_TIME, frame, md5, staged, values
from tillhouse.models.declarations import ORDERS, USERS
from tillhouse.models.orders import read_orders
from tillhouse.models.users import build_users
from tillhouse.operators.frames import literal_frame
from tillhouse.quality import quarantine, queries
from tillhouse.quality.checks import (
    AcceptedValues,
    Condition,
    Relationship,
    Unique,
    extend_suite,
    not_null,
    positive,
)
from tillhouse.quality.dictionary import describe_columns
from tillhouse.quality.gate import submit
from tillhouse.quality.lookalikes import find_merge_candidates
from tillhouse.quality.runner import has_failed, record_results, run_checks
from tillhouse.quality.suite import standard_suite


@pytest.fixture
def models(spark):
    rows = [
        ("a", "bc", 1),
        ("ab", "c", -1),
        ("x", "y", -1),
        ("x", "y", 2),
        ("x", None, None),
        *[(None, None, 3)] * 2,
    ]
    return {
        "child": literal_frame(spark, rows, "code string, part string, amount int"),
        "parent": literal_frame(
            spark, [("a",), ("a",), (None,), ("unused",), ("unused",)], "id string"
        ),
    }


@pytest.mark.parametrize(
    "check, failures",
    [
        (not_null("code")[0], 2),
        (positive("amount"), 2),
        (Condition("amount", "amount > 0", name="positive", where="code = 'x'"), 1),
        (Unique("code"), 1),
        (Unique("amount"), 2),
        (Unique("code,part"), 1),
        (AcceptedValues("code", ["a"]), 2),
        (AcceptedValues("code", ["a"], where="amount > 0"), 1),
        (Relationship("code", "parent", "id"), 4),
    ],
    ids=repr,
)
def test_each_check_type_counts_failures(models, check, failures):
    assert values(run_checks(models, {"child": [check]}), "failures", "status") == [
        (failures, "error")
    ]


def test_standard_suite_has_101_distinct_checks():
    suite = standard_suite(RUN_TIME.date())
    checks_per_model = [
        len({(check.column, check.name) for check in checks})
        for checks in suite.values()
    ]
    assert checks_per_model == [6, 5, 14, 24, 20, 32]
    assert Counter(check.severity for checks in suite.values() for check in checks) == {
        "error": 97,
        "warn": 4,
    }


def test_extend_suite_adds_checks_from_config(models):
    check_config = {
        "child": [
            {
                "kind": "condition",
                "column": "amount",
                "condition": "amount < 3",
                "name": "small",
            }
        ]
    }
    results_df = run_checks(
        models, extend_suite({"child": [Unique("code")]}, check_config)
    )
    assert values(results_df, "test_name", "failures") == [("small", 2), ("unique", 1)]


@pytest.mark.parametrize(
    "entry, message",
    [
        ({"kind": "unheard_of", "column": "code"}, "unheard_of"),
        ({"kind": "unique", "column": "code", "severity": "fatal"}, "severity"),
        ({"kind": "accepted_values", "column": "code"}, "values"),
    ],
)
def test_extend_suite_rejects_invalid_check_config(entry, message):
    with pytest.raises(ValueError, match=message):
        extend_suite({}, {"child": [entry]})


def test_run_checks_rejects_unknown_model(models):
    with pytest.raises(ValueError, match="orphanage"):
        run_checks(models, {"child": [Relationship("code", "orphanage")]})


@pytest.mark.parametrize("severity, failed", [("warn", False), ("error", True)])
def test_only_error_severity_fails_run(models, warehouse, severity, failed):
    table = warehouse.table("test.results")
    checks = [Unique("code", severity=severity), Unique("part", where="false")]
    run_result = record_results(table, run_checks(models, {"child": checks}), RUN_TIME)
    assert run_result.failed == has_failed(table) == failed
    assert set(values(table.read(), "status")) == {severity, "pass"}


def test_quarantined_rows_list_all_failed_checks(models, either_size):
    checks = [
        positive("amount"),
        Unique("code"),
        Relationship("code", "parent", "id"),
        *not_null("amount"),
    ]
    flagged_df = quarantine.with_failed_tests(
        models["child"].filter("code IN ('a', 'x')"), checks, models
    )
    assert values(flagged_df, "amount", "failed_tests", "failure_count") == [
        (None, "amount:not_null,code:relationships", 2),
        (-1, "amount:positive,code:relationships", 2),
        (1, "", 0),
        (2, "code:relationships", 1),
    ]


def test_union_of_clean_and_quarantined_orders_equals_fact_table(
    spark, data_dirs, warehouse
):
    queries.dq_quarantine_orders(spark, data_dirs["awkward"], warehouse.root)
    clean_df = warehouse.table(quarantine.CLEAN_ORDERS_TABLE).read()
    quarantined_df = warehouse.table(quarantine.QUARANTINED_ORDERS_TABLE).read()
    assert not clean_df.isEmpty() and not quarantined_df.isEmpty()
    assert values(clean_df.union(quarantined_df.select(*ORDERS.columns))) == values(
        read_orders(spark, data_dirs["awkward"])
    )


def test_schema_validation_reports_drift_and_preserves_published_table(
    spark, warehouse
):
    users_df = build_users(staged(spark, {}), RUN_TIME)
    assert set(
        values(submit(warehouse, USERS, users_df, "good"), "finding", "rows_published")
    ) == {("OK", 1)}
    folders = USERS.table(warehouse).folders()
    drifted_df = users_df.drop("is_current").withColumns(
        {"total_orders": F.lit(1), "nickname": F.lit("")}
    )
    report_df = submit(warehouse, USERS, drifted_df, "drifted")
    assert values(report_df.filter("finding <> 'OK'").drop("candidate")) == [
        ("is_current", "boolean", None, "MISSING", False, 0),
        ("nickname", None, "string", "UNEXPECTED", False, 0),
        ("total_orders", "bigint", "int", "WRONG_TYPE", False, 0),
    ]
    assert USERS.table(warehouse).folders() == folders


def test_data_dictionary_reports_ranges_except_for_id_columns(spark):
    users_df = build_users(
        staged(
            spark, {}, {"user_id": "u2", "purchase_date": "never", "final_price_rs": 5}
        ),
        RUN_TIME,
    )
    rows = values(
        describe_columns(USERS, users_df),
        "column_name",
        "row_count",
        "null_count",
        "lowest",
        "highest",
    )
    column_stats = {name: tuple(stats) for name, *stats in rows}
    assert column_stats.keys() == USERS.columns.keys()
    assert column_stats["source_user_id"] == (2, 0, None, None)
    assert column_stats["first_purchase_date"] == (2, 1, "2024-03-15", "2024-03-15")
    assert column_stats["lifetime_value"] == (2, 0, "5.00", "90.00")


def test_merge_candidates_ignore_invisible_characters_and_exclude_blank_ids(spark):
    # Synthetic IDs; most deliberately contain a tab, a no-break space or a zero-width space.
    ids = ["u1", "u1\t", "\u00a0u\u200b1", "u2", "\t", "\u00a0"]
    candidates_df = find_merge_candidates(
        build_users(staged(spark, *[{"user_id": user} for user in ids]), RUN_TIME)
    )
    assert (
        values(candidates_df.drop("user_master_id"))
        == [(1, "NEW", md5("U1"), 3, 3, 270, "REPEAT")] * 3
    )
