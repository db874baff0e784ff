"""Tests for querying staging and the master tables through the catalog from another Spark session."""

from tests.support import CSV_RECORD, RUN_TIME, values, write_shop_inputs
from tillhouse.models.publication import append_raw, publish_staging_view
from tillhouse.models.staging import stage
from tillhouse.plans.refresh import refresh
from tillhouse.schedule import THIRD_QUARTER
from tillhouse.sources.inputs import PURCHASES, read_input
from tillhouse.sources.warehouse import Warehouse


def test_view_matches_staging_and_includes_later_loads(spark, data_dirs):
    warehouse = Warehouse(spark)
    raw_df = read_input(spark, data_dirs["awkward"], PURCHASES)
    append_raw(warehouse, raw_df, before=THIRD_QUARTER)
    view_name = publish_staging_view(warehouse, RUN_TIME)
    append_raw(warehouse, raw_df)
    view_df = spark.newSession().table(view_name)
    staged_df = stage(raw_df, RUN_TIME)
    assert (view_df.dtypes, values(view_df)) == (staged_df.dtypes, values(staged_df))


def test_sql_month_filter_prunes_partitions_after_refresh(spark, warehouse, tmp_path):
    input_dir = write_shop_inputs(
        tmp_path / "shop", CSV_RECORD, CSV_RECORD.replace("-03-", "-04-")
    )
    try:
        refresh(
            spark,
            input_dir,
            warehouse.root,
            RUN_TIME,
            ["ingest", "staging", "masters"],
            catalog=True,
        )
        # Corrupt the March partition so the query fails unless that partition is pruned.
        (march_file,) = (tmp_path / "warehouse/master/master_orders").rglob(
            "order_month=2024-03/*.parquet"
        )
        march_file.write_text("not a Parquet file")
        reader_session = spark.newSession()
        april_df = reader_session.sql(
            "SELECT * FROM master.master_orders WHERE order_month = '2024-04'"
        )
        assert values(april_df, "original_price") == [100]
        assert reader_session.table("staging.staging_transactions").count() == 2
    finally:
        for namespace in ("staging", "master", "raw"):
            spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")
