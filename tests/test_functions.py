"""Tests that compare column expressions with expected values computed in plain Python."""

import csv
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import md5
from tillhouse.functions import dates, money, text
from tillhouse.functions.grading import Thresholds, grade
from tillhouse.functions.keys import NULL_MARKER, surrogate_key
from tillhouse.operators.frames import literal_frame
from tillhouse.session import overridden


def evaluate(spark, expression, inputs, data_type="string"):
    """Evaluate an expression over column ``x`` and return a dict mapping each input to its result."""
    df = literal_frame(spark, [(value,) for value in inputs], f"x {data_type}")
    result = df.select("x", expression.alias("y")).toArrow()
    return dict(zip(result["x"].to_pylist(), result["y"].to_pylist()))


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    keys = evaluate(spark, surrogate_key("x", F.lit(Decimal("0.50"))), ["é", "", None])
    assert keys == {
        "é": md5("é-0.50"),
        "": md5("-0.50"),
        None: md5(f"{NULL_MARKER}-0.50"),
    }


def test_normalise_trims_only_ascii_spaces(spark):
    expected = {
        " é1 ": "É1",
        "a b": "A B",
        "\ta": "\tA",
        "a\u00a0": "A\u00a0",
        "  ": "",
        None: None,
    }
    assert evaluate(spark, text.normalise("x"), expected) == expected


def test_shape_masks_only_ascii_letters_and_digits(spark):
    expected = {"15 Mar 2024": "99 AAA 9999", "é٣/": "é٣/", "": ""}
    assert evaluate(spark, text.shape("x"), expected) == expected


def test_parse_day_first_accepts_only_valid_calendar_dates(spark):
    def date_or_none(day, month, year):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = product(
        [0, 1, 28, 29, 30, 31, 32],
        [0, 1, 2, 4, 12, 13],
        [0, 1, 1582, 1900, 2023, 2024, 9999],
    )
    expected = {
        f"{d:02d}-{m:02d}-{y:04d}": date_or_none(d, m, y) for d, m, y in date_parts
    }
    expected |= dict.fromkeys(
        ["1-2-2024", "01-02-24", " 01-02-2024", "01-02-2024\n", "01/02/2024", "", None]
    )
    assert evaluate(spark, dates.parse_day_first(F.col("x")), expected) == expected


def test_time_arithmetic_ignores_daylight_saving(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    after_dst_gap = datetime(2024, 3, 10, 4, 0, 0, 999_999)
    elapsed = dates.whole_seconds_between(dates.instant(datetime(2024, 3, 10)), "x")
    assert evaluate(spark, elapsed, [in_dst_gap, after_dst_gap], "timestamp_ntz") == {
        in_dst_gap: 9000,
        after_dst_gap: 14400,
    }
    hour = dates.start_of_hour(F.col("x"))
    assert evaluate(spark, hour, [in_dst_gap], "timestamp_ntz") == {
        in_dst_gap: datetime(2024, 3, 10, 2)
    }


@pytest.mark.parametrize(
    "start, end, labels",
    [
        ("2024-05-15", "2024-07-01", ["2024-05", "2024-06"]),
        ("2023-12-31", "2024-01-02", ["2023-12", "2024-01"]),
        ("2024-05-15", "2024-05-15", []),
    ],
)
def test_month_labels_exclude_end_date(start, end, labels):
    assert (
        dates.list_month_labels(date.fromisoformat(start), date.fromisoformat(end))
        == labels
    )


def test_conversion_rounds_half_away_from_zero(spark):
    amounts = [Decimal(cents).scaleb(-2) for cents in [*range(-30, 30), 10**17 + 2]]
    expected = {
        x: (x * Decimal("0.75")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for x in amounts
    }
    rate = F.lit(Decimal("0.75")).cast(money.RATE_TYPE)
    assert (
        evaluate(spark, money.convert_amount("x", rate), amounts, money.AMOUNT_TYPE)
        == expected
    )


def test_mean_just_below_half_a_cent_is_not_rounded_up(spark):
    mean = money.rounded_quotient(F.col("x"), F.lit(2_000_000))
    expected = {
        "9999.99": "0.00",
        "10000.00": "0.01",
        "-9999.99": "0.00",
        "-10000.00": "-0.01",
    }
    expected = {Decimal(total): Decimal(rounded) for total, rounded in expected.items()}
    assert evaluate(spark, mean, expected, money.TOTAL_TYPE) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_raises_regardless_of_ansi_mode(spark, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="does not fit"
    ):
        evaluate(spark, money.fit(F.col("x")), [Decimal(10**16)], money.TOTAL_TYPE)


def test_grade_thresholds_are_exclusive(spark):
    status = grade(
        F.col("x"),
        Thresholds(Fraction("0.3"), Fraction("0.5")),
        per=F.lit(10),
        missing="none",
    )
    expected = {3: "pass", 4: "warn", 5: "warn", 6: "error", None: "none"}
    assert evaluate(spark, status, expected, "long") == expected
