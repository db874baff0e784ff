"""Tests that compare the data marts with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tests.support import (
    RUN_TIME,
    assert_matches_sql,
    frame,
    staged,
    make_transactions_df,
    values,
    write_inputs,
)
from tillhouse.currency.rates import get_latest_rate
from tillhouse.definitions import load_reference_sql
from tillhouse.incremental.dimension_history import (
    derive_segment_periods,
    track_user_history,
)
from tillhouse.marts import customers, sales
from tillhouse.marts.baskets import top_copurchased_products
from tillhouse.marts.queries import monthly_revenue_close, storefront_orders
from tillhouse.marts.storefronts import ORPHAN_EVENTS_TABLE
from tillhouse.models.staging import read_staged, read_transactions
from tillhouse.models.users import build_users
from tillhouse.schedule import QUARTERLY_RUNS
from tillhouse.sources.inputs import RATES

MARCH = date(2024, 3, 1)


def test_order_rollup_groups_purchases_by_user_and_day(spark):
    methods_by_user = {
        "mixed": ["UPI", "Credit Card", None],
        "one": ["UPI", None],
        "unknown": [None],
    }
    lines = [
        {"user_id": user, "payment_method": method, "final_price_rs": 4 * n}
        for user in methods_by_user
        for n, method in enumerate(methods_by_user[user])
    ]
    order_headers = sales.roll_up_orders(
        make_transactions_df(spark, *lines * 2),
        get_latest_rate(frame(spark, RATES, {})),
    )
    assert values(
        order_headers,
        "line_count",
        "product_count",
        "final_price_gbp",
        "payment_method",
    ) == [
        (1, 1, 0, None),
        (2, 1, 3, "UPI"),
        (3, 1, 9, "MIXED"),
    ]


def test_subtotals_sum_transactions_and_count_distinct_buyers(spark):
    transactions = make_transactions_df(
        spark, {}, {"product_id": "p2", "payment_method": None}
    )
    totals = sales.revenue_with_subtotals(
        transactions, get_latest_rate(frame(spark, RATES, {}))
    )
    assert values(totals, "level", "payment_method", "transactions", "buyers") == [
        ("category", None, 2, 1),
        ("month", None, 2, 1),
        ("payment", None, 1, 1),
        ("payment", "UPI", 1, 1),
        ("total", None, 2, 1),
    ]


def test_best_sellers_break_ties_by_id_and_report_total_category_revenue(spark):
    revenue = {"c": 30, "b": 20, "a": 20, "d": 1}
    transactions = make_transactions_df(
        spark,
        *[
            {"product_id": product_id, "final_price_rs": price}
            for product_id, price in revenue.items()
        ],
    )
    ranked = sales.best_sellers(transactions, top=2)
    assert values(ranked, "product_rank", "product_id", "category_revenue_usd") == [
        (1, "C", 71),
        (2, "A", 71),
    ]


def test_tied_values_get_equal_rfm_scores(spark):
    lines = [
        {"user_id": f"u{n}", "final_price_rs": price}
        for n, price in enumerate([1, 1, 1, 2, 3])
    ]
    scores = customers.score_rfm(
        customers.compute_rfm_metrics(
            build_users(staged(spark, *lines), RUN_TIME), MARCH
        )
    )
    assert values(scores, "monetary_score") == [1, 1, 1, 4, 5]
    assert set(values(scores, "recency_days", "recency_score", "frequency_score")) == {
        (0, 1, 1)
    }


def test_cohort_retention_groups_buyers_by_first_purchase_month(spark):
    transactions = make_transactions_df(
        spark,
        {},
        {"user_id": "u2"},
        {"purchase_date": "01-05-2024", "final_price_rs": 5},
    )
    assert values(customers.compute_cohort_retention(transactions)) == [
        (MARCH, 0, 2, 2, 1, 180, 180),
        (MARCH, 2, 2, 1, 0.5, 5, 185),
    ]


def test_derived_segments_give_the_same_revenue_as_the_stored_history(
    spark, warehouse, data_dirs
):
    lines = read_staged(spark, data_dirs["awkward"])
    transactions = read_transactions(spark, data_dirs["awkward"])
    stored = track_user_history(warehouse, lines, QUARTERLY_RUNS)
    derived = derive_segment_periods(lines, QUARTERLY_RUNS)
    assert values(customers.revenue_by_segment(transactions, derived)) == values(
        customers.revenue_by_segment(transactions, stored)
    )


def test_transition_is_counted_only_when_user_segment_changes(spark):
    lines = staged(
        spark,
        *[
            {"final_price_rs": month, "loaded_at": datetime(2024, month, 2)}
            for month in (1, 4, 7)
        ],
    )
    transitions = customers.count_segment_moves(
        derive_segment_periods(lines, QUARTERLY_RUNS)
    )
    assert values(transitions) == [
        (QUARTERLY_RUNS[0], None, "NEW", 1),
        (QUARTERLY_RUNS[1], "NEW", "REPEAT", 1),
    ]


def test_events_apply_only_to_their_storefront_and_can_settle_in_another_currency(
    spark, warehouse, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "data",
        raw_ecommerce_data=[{}],
        raw_regional_data=[{}],
        regional_status_events=[
            {"event_id": 1, "new_final_price": 10, "currency": " usd"},
            {"event_id": 2, "user_id": "nobody"},
        ],
        exchange_rates=[{}, {"currency_from": "EUR", "rate": "0.5"}],
    )
    orders = storefront_orders(spark, data_dir, warehouse.root)
    assert values(
        orders,
        "storefront",
        "currency",
        "order_status",
        "net_currency",
        "booked_gbp",
        "net_gbp",
    ) == [
        ("MAIN", "USD", "COMPLETED", "USD", 67.5, 67.5),
        ("REGIONAL", "EUR", "REFUNDED", "USD", 45, 7.5),
    ]
    assert values(warehouse.table(ORPHAN_EVENTS_TABLE).read(), "event_id") == [2]


def test_late_purchases_and_refunds_are_posted_once_to_later_closes(
    spark, warehouse, tmp_path
):
    april, may, june = (datetime(2024, month, 1) for month in (4, 5, 6))
    data_dir = write_inputs(
        tmp_path / "data",
        raw_ecommerce_data=[{}, {"final_price_rs": 20, "loaded_at": april}],
        order_status_events=[
            {"event_id": 1, "new_final_price": 10, "loaded_at": "2024-04-20"}
        ],
        exchange_rates=[{"rate": "0.5"}],
    )
    monthly_revenue_close(spark, data_dir, warehouse.root, [april])
    for _ in range(2):
        ledger = monthly_revenue_close(
            spark, data_dir, warehouse.root, [april, may, june]
        )
    assert values(ledger) == [
        (april, "MAIN", "2024-03", 1, 0, 1, 0, 45, 45),
        (may, "MAIN", "2024-03", 2, 0, 1, 1, 15, -30),
        (june, "MAIN", "2024-03", 2, 0, 0, 0, 15, 0),
    ]


@pytest.mark.parametrize("paired_up_to", [0, 3])
def test_copurchases_match_reference_sql_when_baskets_exceed_pairing_limit(
    spark, data_dirs, paired_up_to
):
    actual = top_copurchased_products(
        read_transactions(spark, data_dirs["awkward"]), top=2, paired_up_to=paired_up_to
    )
    expected_sql = f"FROM ({load_reference_sql('products_bought_together')}) WHERE partner_rank <= 2"
    assert_matches_sql(actual.toArrow(), data_dirs["awkward"], expected_sql)
