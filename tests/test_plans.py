"""End-to-end tests for the pipelines and their CLI. All input data is synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import (
    CSV_HEADER,
    CSV_RECORD,
    RUN_TIME,
    md5,
    values,
    write_files,
    write_inputs,
)
from tillhouse import cli
from tillhouse.incremental.backfill import get_staged_table
from tillhouse.jobs import JOBS
from tillhouse.plans.refresh import refresh, summarise
from tillhouse.plans.update import update

RATE_LINES = ["currency_from,currency_to,rate,effective_date", "USD,GBP,0.5,2024-01-01"]


@pytest.fixture
def input_dir(tmp_path):
    records = [CSV_RECORD, CSV_RECORD.replace("u1", "u2").replace("UPI", "Cheque")]
    return write_files(
        tmp_path / "input",
        {"landing/a.csv": [CSV_HEADER, *records], "exchange_rates.csv": RATE_LINES},
    )


def test_refresh_without_rate_file_writes_nothing(warehouse, tmp_path):
    dir_without_rates = write_files(
        tmp_path / "input", {"landing/a.csv": [CSV_HEADER, CSV_RECORD]}
    )
    assert cli.main(["refresh", dir_without_rates, warehouse.root]) == cli.BAD_INPUT
    assert warehouse.table_names() == []


def test_refresh_rejects_unknown_step(spark, warehouse, input_dir):
    with pytest.raises(ValueError, match="master"):
        refresh(spark, input_dir, warehouse.root, RUN_TIME, steps=["master"])


def test_cli_runs_individual_refresh_steps_and_reports(
    warehouse, input_dir, tmp_path, capsys
):
    extra_tests_path = tmp_path / "tests.json"
    price_check = {
        "kind": "condition",
        "column": "avg_price",
        "condition": "avg_price < 50",
        "name": "affordable",
    }
    extra_tests_path.write_text(json.dumps({"master_products": [price_check]}))
    command = [
        "refresh",
        input_dir,
        warehouse.root,
        "--run-time",
        "2025-01-01",
        "--steps",
    ]
    assert cli.main([*command, "tests"]) == cli.BAD_INPUT
    assert cli.main([*command, "ingest"]) == cli.main([*command, "masters"]) == cli.OK
    assert (
        cli.main([*command, "tests", "--tests", str(extra_tests_path)])
        == cli.TESTS_FAILED
    )

    report_command = [
        "run",
        "rfm_scores",
        warehouse.root,
        "--warehouse",
        warehouse.root,
        "--set",
        "today=2024-03-22",
    ]
    assert cli.main(report_command) == cli.OK
    assert values(warehouse.table("reports.rfm_scores").read(), "recency_days") == [
        7,
        7,
    ]
    capsys.readouterr()
    assert (
        cli.main(
            [
                "sql",
                warehouse.root,
                "SELECT sum(final_price_gbp) FROM master_master_orders",
            ]
        )
        == cli.OK
    )
    assert (
        cli.main(
            ["sql", warehouse.root, "SELECT payment_method FROM staging_transactions"]
        )
        == cli.OK
    )
    assert cli.main(["tables", warehouse.root]) == cli.OK
    stdout = capsys.readouterr().out
    assert (
        "90.00" in stdout
        and "CHEQUE" in stdout
        and "master.master_users owner=data_engineering" in stdout
    )


def test_cli_runs_quality_checks_and_backfills(spark, warehouse, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data", raw_ecommerce_data=[{}, {}, {"purchase_date": "01-04-2024"}]
    )
    assert (
        cli.main(["run", "dq_staging", data_dir, "--save", str(tmp_path / "saved")])
        == cli.TESTS_FAILED
    )
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 14
    assert (
        cli.main(["run", "dq_staging", data_dir, "--set", "colour=red"])
        == cli.BAD_INPUT
    )
    assert (
        cli.main(["backfill", data_dir, warehouse.root, "2024-03-01", "2024-04-01"])
        == cli.OK
    )
    assert get_staged_table(warehouse).read().count() == 2


def test_update_fails_on_anomaly_only_after_day_is_complete(warehouse, tmp_path):
    rows = [{"loaded_at": f"2024-03-{day:02d} 10:00"} for day in [*range(1, 10), 9, 9]]
    data_dir = write_inputs(tmp_path / "data", raw_ecommerce_data=rows)
    command = ["update", data_dir, warehouse.root, "--steps", "metrics"]
    assert cli.main([*command, "--run-time", "2024-03-09 12:00"]) == cli.OK
    assert cli.main([*command, "--run-time", "2024-03-10"]) == cli.TESTS_FAILED


def test_cli_lists_every_job(capsys):
    assert cli.main(["jobs"]) == cli.OK
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}` |" not in job_docs] == []
