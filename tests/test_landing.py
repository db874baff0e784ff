"""Tests for CSV ingestion. The exports are synthetic, and some are deliberately malformed."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import RUN_TIME, values
from tillhouse.sources.inputs import PURCHASES, read_input

EXPECTED_ROW = (
    "u1",
    "p1",
    "15-03-2024",
    "Books",
    Decimal(100),
    Decimal(10),
    Decimal(90),
    "UPI",
    RUN_TIME,
)


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=PURCHASES):
        read_input(spark, str(tmp_path), PURCHASES)
