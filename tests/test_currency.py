"""Tests for exchange rate lookup and currency conversion. All rates are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import frame, staged, make_transactions_df, values
from tillhouse.currency import conversion
from tillhouse.currency.chains import find_shortest_rate_chains
from tillhouse.operators.joins import lookup
from tillhouse.sources.inputs import RATES, REGIONAL_PURCHASES


def rates(spark, *quotes):
    """Build an exchange rates DataFrame from strings such as 'USD GBP 0.75 2024-01-01'."""
    columns = ("currency_from", "currency_to", "rate", "effective_date")
    return frame(spark, RATES, *[dict(zip(columns, quote.split())) for quote in quotes])


def test_preview_uses_highest_of_latest_rates_for_currency_pair(spark):
    rates_df = rates(
        spark,
        "USD GBP 0.9 2024-01-01",
        "USD GBP 0.75 2024-02-01",
        "USD GBP 0.7 2024-02-01",
        "EUR GBP 5",
    )
    assert values(conversion.preview_conversion(rates_df)) == [
        ("USD", "GBP", 100, 75, Decimal("0.75"))
    ]
    assert values(conversion.preview_conversion(rates(spark))) == [
        ("USD", "GBP", 100, None, None)
    ]


def test_rate_applies_from_effective_date_until_next_rate(spark):
    rates_df = rates(spark, "USD GBP 0.5 2024-03-01", "USD GBP 2 2024-03-10")
    days = [
        "never",
        "29-02-2024",
        "01-03-2024",
        "09-03-2024",
        "10-03-2024",
        "31-12-9999",
    ]
    result_df = conversion.convert_at_purchase_date(
        staged(spark, *[{"purchase_date": day} for day in days]), rates_df
    )
    amounts = [
        amount for _, amount in values(result_df, "purchase_date", "final_price_gbp")
    ]
    assert amounts == [None, None, 45, 45, 180, 180]


def test_regional_conversion_status_explains_null_amounts(spark):
    cases = [
        ({"currency": " eur"}, "OK", 45),
        ({"currency": "GBP", "purchase_date": "never"}, "OK", 90),
        ({"currency": " ", "purchase_date": "never"}, "NO_CURRENCY", None),
        ({"currency": "EUR", "purchase_date": "never"}, "NO_DATE", None),
        ({"currency": "SEK"}, "NO_RATE", None),
    ]
    raw_df = frame(
        spark,
        REGIONAL_PURCHASES,
        *[row | {"price_rs": n} for n, (row, *_) in enumerate(cases)],
    )
    result_df = conversion.convert_regional(
        conversion.stage_regional(raw_df), rates(spark, "EUR GBP 0.5", "GBP SEK 13")
    )
    assert values(result_df, "price", "conversion_status", "final_price_gbp") == [
        (n, *expected) for n, (_, *expected) in enumerate(cases)
    ]


def test_each_sale_is_rounded_before_revenue_is_summed(spark):
    sales = make_transactions_df(
        spark, *[{"user_id": user, "final_price_rs": "0.01"} for user in "abc"]
    )
    revenue = conversion.compute_revenue_per_currency(
        sales, rates(spark, "USD GBP 0.5", "USD JPY 150 2030-01-01")
    )
    assert values(revenue) == [
        (date(2024, 3, 1), "GBP", 3, 0, Decimal("0.03")),
        (date(2024, 3, 1), "JPY", 3, 3, None),
    ]


def test_restatement_is_zero_for_constant_rate(spark):
    rates_df = rates(
        spark, "USD GBP 0.777777 2024-01-01", "USD GBP 0.777777 2024-06-01"
    )
    assert values(
        conversion.restate_revenue(make_transactions_df(spark, {}), rates_df),
        "restatement_gbp",
    ) == [0]


def test_rate_chains_use_shortest_path_break_ties_alphabetically_and_ignore_cycles(
    spark,
):
    edges = [
        "EUR GBP 2",
        "USD GBP 3",
        "SEK USD 5",
        "SEK EUR 7",
        "NOK SEK 11",
        "SEK NOK 1",
        "AAA BBB 1",
        "GBP CHF 1",
    ]
    chains = {
        ">".join(codes): rate
        for _, codes, rate in values(find_shortest_rate_chains(rates(spark, *edges)))
    }
    assert chains == pytest.approx(
        {
            "GBP": 1,
            "EUR>GBP": 2,
            "USD>GBP": 3,
            "SEK>EUR>GBP": 14,
            "NOK>SEK>EUR>GBP": 154,
        }
    )


def test_rate_is_stale_after_31_days(spark):
    rows = [{"purchase_date": f"{day}-03-2024"} for day in ("03", "04", "04")] + [
        {"purchase_date": "01-01-2024"}
    ]
    regional_df = conversion.stage_regional(
        frame(spark, REGIONAL_PURCHASES, *rows, {"currency": "GBP"})
    )
    assert values(
        conversion.compute_rate_staleness(
            regional_df, rates(spark, "EUR GBP 0.85 2024-02-01")
        )
    ) == [
        ("EUR", date(2024, 1, 1), 1, 1, 0, 0, None),
        ("EUR", date(2024, 3, 1), 3, 0, 2, 180, 32),
    ]


def test_far_future_rate_does_not_expand_calendar(spark, monkeypatch):
    rates_df = rates(spark, "USD GBP 0.5 2024-12-30", "USD GBP 2 9999-12-31")
    calendar_sizes = []

    def spy_lookup(df, calendar_df, *args, **kwargs):
        calendar_sizes.append(calendar_df.count())
        return lookup(df, calendar_df, *args, **kwargs)

    monkeypatch.setattr("tillhouse.currency.rates.lookup", spy_lookup)
    days = ["29-12-2024", "31-12-2024", "01-06-5000", "30-12-9999", "31-12-9999"]
    result_df = conversion.convert_at_purchase_date(
        staged(spark, *[{"purchase_date": day} for day in days]), rates_df
    )
    assert [
        amount for _, amount in values(result_df, "purchase_date", "final_price_gbp")
    ] == [None, 45, 45, 45, 180]
    assert calendar_sizes == [2 + 365]
