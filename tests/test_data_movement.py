"""Tests that shuffle and write volumes stay a small multiple of the job input. All data is synthetic."""

import re
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    RUN_TIME,
    make_arrow_table,
    frame,
    md5,
    make_staged_with_key_date,
    get_physical_plan,
    staged,
    values,
    write_inputs,
)
from tillhouse.currency.rates import null_rate
from tillhouse.incremental import orders as merged_orders
from tillhouse.jobs import JOBS
from tillhouse.models import products as product_model
from tillhouse.models import users as user_model
from tillhouse.models.declarations import ORDERS
from tillhouse.models.gathering import cluster_transactions_by_period
from tillhouse.models.orders import build_orders
from tillhouse.models.products import build_products
from tillhouse.models.staging import read_staged, deduplicate_transactions
from tillhouse.models.users import build_users
from tillhouse.monitoring.models import Outlines
from tillhouse.operators import joins
from tillhouse.operators.scratch import materialize
from tillhouse.quality.checks import Unique
from tillhouse.quality.gate import submit
from tillhouse.quality.runner import run_checks
from tillhouse.session import (
    MAX_GROUP_ROWS_CONF,
    TASK_INPUT_BYTES_CONF,
    overridden,
    shuffle_partitions,
)
from tillhouse.sources.inputs import PURCHASES, RATES


def test_drift_audit_shuffles_full_rows_only_for_mismatched_orders(
    spark, warehouse, either_size
):
    lines = [{"user_id": f"u{n}"} for n in range(20)]
    rates = frame(spark, RATES, {})
    merged = merged_orders.load_orders(
        warehouse, make_staged_with_key_date(spark, *lines), rates, RUN_TIME
    )
    corrected = {"user_id": "u1", "discount": None}
    superseded = {"user_id": "u2", "discount": "5"}
    current_lines = staged(spark, *lines[2:], corrected, superseded, {"user_id": "new"})
    with patch.object(
        merged_orders, "count_differences", wraps=merged_orders.count_differences
    ) as diff_spy:
        drift = values(
            merged_orders.compute_merge_drift(merged, current_lines, rates).filter(
                "differing_rows > 0"
            )
        )
    order_ids = {
        user: md5(md5(f"{user}-p1-15-03-2024-90.00")) for user in ("u0", "u1", "new")
    }
    assert drift == [
        ("discount_percentage", 21, 1, order_ids["u1"]),
        ("order_master_id", 21, 2, min(order_ids["u0"], order_ids["new"])),
    ]
    assert [df.count() for df in diff_spy.call_args.args[:2]] == [3, 3]


@pytest.fixture
def write_plans(monkeypatch):
    """Record Parquet writes and return a function that lists their physical plans, filtered by path substring."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((path, get_physical_plan(writer._df)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda substring: [plan for path, plan in writes if substring in path]


def test_dimensions_shuffle_non_skewed_keys_once_and_count_hot_keys_exactly(spark):
    hot_key_lines = [
        {"user_id": "guest", "product_id": "hit", "final_price_rs": n % 500}
        for n in range(1000)
    ]
    lines = staged(
        spark, *hot_key_lines, {}, {}, {"final_price_rs": 10}, {"user_id": "u2"}
    )
    users = build_users(lines, RUN_TIME)
    products = build_products(lines, RUN_TIME)
    assert all(
        get_physical_plan(df).count("REPARTITION_BY_NUM") == 1
        for df in (users, products)
    )
    assert values(users, "source_user_id", "total_orders") == [
        ("GUEST", 500),
        ("U1", 2),
        ("U2", 1),
    ]
    assert values(products, "source_product_id", "times_sold", "unique_customers") == [
        ("HIT", 500, 1),
        ("P1", 3, 2),
    ]


def get_shuffled_columns(plan):
    """Return the set of input column names for each Exchange in a physical plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def has_order_shuffle(plan):
    return any(
        "source_transaction_id" in columns for columns in get_shuffled_columns(plan)
    )


def test_load_shuffles_lines_once_and_never_shuffles_orders(
    spark, warehouse, write_plans
):
    merged_orders.load_orders(
        warehouse,
        make_staged_with_key_date(spark, {}, {}, {"user_id": "u2"}),
        frame(spark, RATES, {}),
        RUN_TIME,
    )
    (plan,) = write_plans("/merged_orders/")
    assert sum(
        "transaction_id" in columns for columns in get_shuffled_columns(plan)
    ) == 1 and not has_order_shuffle(plan)


@pytest.mark.parametrize("copies", [2, 3000])
def test_clustering_avoids_partition_skew_from_hot_dates_and_duplicates(spark, copies):
    same_day_lines = [{"user_id": f"u{n}"} for n in range(3000)]
    lines = make_staged_with_key_date(
        spark,
        *same_day_lines,
        *[{}] * copies,
        {"purchase_date": "soon"},
        {"purchase_date": "01-01-1970"},
    )
    with overridden(spark, {MAX_GROUP_ROWS_CONF: "500"}):
        clustered = cluster_transactions_by_period(lines)
    assert values(clustered) == values(deduplicate_transactions(lines))
    if copies > 500:
        assert "REBALANCE" in get_physical_plan(clustered)
    else:
        assert (
            max(values(clustered.groupBy(F.spark_partition_id()).count(), "count"))
            < 1200
        )


def test_unique_check_uses_binary_keys_without_colliding_with_other_strings(spark):
    hex_key = "61" * 15 + "6a"
    codes = [
        hex_key,
        hex_key.upper(),
        bytes.fromhex(hex_key).decode(),
        f"{hex_key}\n",
        "",
        md5("x"),
        md5("x"),
        "é",
        "é",
        None,
        None,
    ]
    df = spark.createDataFrame([(code,) for code in codes], "code string")
    results = run_checks({"codes": df}, {"codes": [Unique("code")]})
    assert values(results, "failures") == [2] and "unhex" in get_physical_plan(results)


@pytest.fixture
def shop(tmp_path):
    """Create an input directory with one purchase for each of 200 products, plus a refund of the first."""
    lines = [
        {"product_id": f"p{n}", "purchase_date": f"15-0{3 + n % 2}-2024"}
        for n in range(200)
    ]
    refund = {
        "event_id": 1,
        "product_id": "p0",
        "new_final_price": "0",
        "loaded_at": "2024-05-02",
    }
    return write_inputs(
        tmp_path / "shop",
        raw_ecommerce_data=lines,
        exchange_rates=[{}],
        order_status_events=[refund],
    )


def test_published_fact_is_rebalanced_by_month_before_keys_are_added(
    spark, shop, write_plans
):
    JOBS["catalog_publish"](spark, shop)
    (plan,) = write_plans("/master_orders/")
    assert "REBALANCE" in plan and not has_order_shuffle(plan)


@pytest.fixture
def shuffled_joins(large_data_settings):
    """Yield a function that lists both inputs of each salted join whose fact side has the given column."""
    with patch.object(joins, "salted_join", wraps=joins.salted_join) as join_spy:
        yield lambda column: [
            call.args[:2]
            for call in join_spy.call_args_list
            if column in call.args[0].columns
        ]


def test_only_lines_changed_by_product_lookup_are_shuffled(spark, shuffled_joins):
    unchanged = [{"product_id": f"p{n}"} for n in range(100)]
    multi_category, recategorised, unmatched = (
        {"product_id": name, "price_rs": n}
        for n, name in enumerate(["twice", "moved", "new"])
    )
    previous_lines = staged(
        spark,
        *unchanged,
        multi_category,
        multi_category | {"category": "Toys"},
        recategorised | {"category": "Sports"},
    )
    users = build_users(previous_lines, RUN_TIME)
    products = build_products(previous_lines, RUN_TIME)
    orders = build_orders(
        staged(spark, *unchanged, multi_category, recategorised, unmatched),
        users,
        products,
        null_rate(),
        RUN_TIME,
    )
    assert values(
        orders, "original_price", "product_category", "product_master_id"
    ) == [
        (0, "BOOKS", md5("TWICE")),
        (0, "TOYS", md5("TWICE")),
        (1, "SPORTS", md5("MOVED")),
        (2, None, None),
        *sorted((100, "BOOKS", md5(f"P{n}")) for n in range(100)),
    ]
    ((shuffled_lines, _),) = shuffled_joins("price")
    assert shuffled_lines.count() < 10


def test_orders_with_late_arriving_dimensions_are_written_without_shuffle(
    spark, shop, write_plans
):
    JOBS["late_dimension_repair"](spark, shop)
    assert not has_order_shuffle(write_plans("/orders_with_orphans/")[0])


def test_duplicate_monitor_skips_join_for_products_with_one_dimension_row(
    spark, shuffled_joins
):
    lines = staged(
        spark, *[{"product_id": f"p{n}"} for n in range(100)], {"category": "Toys"}
    )
    rates = Outlines.of(lines).duplicate_rates().filter(F.col("model") == ORDERS.name)
    assert values(rates, "row_count", "distinct_keys") == [(103, 100)]
    ((shuffled_lines, _),) = shuffled_joins("price")
    assert shuffled_lines.count() < 10


def test_orphan_event_lookup_prefilters_to_candidate_orders(
    spark, shop, shuffled_joins
):
    assert JOBS["storefront_orders"](spark, shop).count() == 200
    (candidate_orders,) = [lookup_df for _, lookup_df in shuffled_joins("event_id")]
    assert 1 <= candidate_orders.count() < 10


def get_compression_codecs(directory):
    """Return the compression codecs used by the non-empty Parquet files under a directory."""
    footers = map(pq.read_metadata, directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_quality_gate_compresses_hash_keys_with_zstd(spark, warehouse, tmp_path):
    lines = staged(spark, {})
    orders = build_orders(
        lines,
        build_users(lines, RUN_TIME),
        build_products(lines, RUN_TIME),
        null_rate(),
        RUN_TIME,
    )
    submit(warehouse, ORDERS, orders, "candidate")
    assert get_compression_codecs(tmp_path / "warehouse") == {"ZSTD"}


def test_partitioned_write_produces_one_file_per_month_without_shuffling_orders(
    spark, shop, tmp_path, write_plans
):
    months = JOBS["orders_partitioned_write"](spark, shop, str(tmp_path / "out"))
    (plan,) = write_plans("/orders_by_month/")
    assert values(months, "order_month", "orders") == [
        ("2024-03", 100),
        ("2024-04", 100),
    ]
    assert (
        not has_order_shuffle(plan)
        and len(list((tmp_path / "out").rglob("part-*.parquet"))) == 2
    )


def test_revenue_close_tracks_orders_by_binary_id(spark, shop, write_plans):
    ledger = JOBS["monthly_revenue_close"](
        spark, shop, None, [datetime(2024, 5, 1), datetime(2024, 6, 1)]
    )
    assert values(ledger.filter("order_month = '2024-03'"), "posted_gbp") == [
        Decimal("-67.50"),
        Decimal("6750.00"),
    ]
    assert "unhex" in write_plans("/revenue_closes/")[0]


def test_partition_count_scales_with_input_size(spark, shop):
    session = spark.newSession()
    JOBS["distinct_transactions"](session, shop)
    assert (
        session.conf.get("spark.sql.files.maxPartitionBytes", None) is None
        and shuffle_partitions(session) == 8
    )
    session.conf.set(TASK_INPUT_BYTES_CONF, "256")
    assert JOBS["distinct_transactions"](session, shop).count() == 200
    assert (
        session.conf.get("spark.sql.files.maxPartitionBytes") == "256"
        and shuffle_partitions(session) > 8
    )


def test_explicit_split_size_is_preserved_while_shuffle_partitions_scale(spark, shop):
    session = spark.newSession()
    session.conf.set(TASK_INPUT_BYTES_CONF, "256")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    assert values(JOBS["late_arrival_profile"](session, shop), "transactions") == [
        100,
        100,
    ]
    assert (
        session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
        and shuffle_partitions(session) > 8
    )


def test_clean_and_quarantined_orders_are_compressed_with_zstd(spark, shop, tmp_path):
    JOBS["dq_quarantine_orders"](spark, shop, str(tmp_path / "out"))
    assert get_compression_codecs(tmp_path / "out") == {"ZSTD"}


def test_large_merge_looks_up_only_orders_that_may_already_exist(
    spark, warehouse, shuffled_joins
):
    april = {"purchase_date": "15-04-2024"}
    later_load = {"loaded_at": "2024-04-20"}
    # Both lines in each pair share a transaction ID, but only the first has a parseable date.
    march_pair, april_pair = (
        [
            {"purchase_date": day, "final_price_rs": -5},
            {"purchase_date": f"{day}-", "final_price_rs": 5},
        ]
        for day in ("15-03-2024", "15-04-2024")
    )
    existing = [{}, april, march_pair[0], april_pair[1]]
    updates = [{}, april, march_pair[1], april_pair[0]]
    inserts = [april | {"user_id": f"new{n}"} for n in range(100)]
    lines = make_staged_with_key_date(
        spark, *existing, *[line | later_load for line in updates + inserts]
    )
    rates = frame(spark, RATES, {})
    merged_orders.load_orders(
        warehouse, lines, rates, datetime(2024, 4, 1), before=datetime(2024, 4, 1)
    )
    orders = merged_orders.load_orders(warehouse, lines, rates, RUN_TIME)
    assert (
        orders.count(),
        orders.filter("dbt_updated_at > dbt_processed_at").count(),
    ) == (104, 4)
    assert [lookup_df.count() for _, lookup_df in shuffled_joins("place")] == [4]


@pytest.fixture
def shuffled_ids(monkeypatch):
    """Return a function that counts, per dimension build, the lines shuffled with a non-empty transaction ID."""
    shuffle_inputs = []

    def record_partitioning(*args):
        non_skewed_df, skewed_df = joins.partition_unless_hot(*args)
        shuffle_inputs.append(non_skewed_df.union(skewed_df))
        return non_skewed_df, skewed_df

    for model in (user_model, product_model):
        monkeypatch.setattr(model, "partition_unless_hot", record_partitioning)
    return lambda: [
        lines.filter(F.length("transaction_id") > 0).count() for lines in shuffle_inputs
    ]


def test_lines_are_checked_against_dimensions_without_shuffling_hex_keys(
    spark, large_data_settings, write_plans
):
    lines = staged(
        spark, {"price_rs": 1}, {"price_rs": 2, "user_id": "u2", "product_id": "p2"}
    )
    users = build_users(lines, RUN_TIME).replace(md5("U2"), md5("U2").upper())
    products = build_products(lines, RUN_TIME).replace(md5("P2"), "rekeyed")
    orders = build_orders(
        lines, materialize(users), materialize(products), null_rate(), RUN_TIME
    )
    keys = values(orders, "original_price", "user_master_id", "product_master_id")
    assert keys == [(1, md5("U1"), md5("P1")), (2, None, "rekeyed")]
    missing_users_plan, irregular_products_plan = [
        plan for plan in write_plans("/rows") if "LeftAnti" in plan
    ]
    assert "unhex" in missing_users_plan
    assert (
        sum(
            "product_master_id" in columns
            for columns in get_shuffled_columns(irregular_products_plan)
        )
        == 1
    )


@pytest.mark.parametrize("lines", [1000, 4000])
def test_rows_per_partition_stay_bounded_when_session_allows_large_splits(
    spark, tmp_path, lines
):
    raw_table = make_arrow_table(
        PURCHASES, [{"user_id": f"u{n}"} for n in range(lines)]
    )
    pq.write_table(raw_table, tmp_path / f"{PURCHASES}.parquet", row_group_size=50)
    session = spark.newSession()
    session.conf.set(TASK_INPUT_BYTES_CONF, "4096")
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    assert values(
        JOBS["late_arrival_profile"](session, str(tmp_path)), "transactions"
    ) == [lines]
    assert (
        max(
            values(
                read_staged(session, str(tmp_path))
                .groupBy(F.spark_partition_id())
                .count(),
                "count",
            )
        )
        <= 300
    )
