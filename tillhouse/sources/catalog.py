"""Expose warehouse tables to Spark SQL as temporary views or catalog tables."""

from pyspark.sql import SparkSession

from tillhouse.operators.changelog import UPSERT_KEY, current_rows
from tillhouse.sources.tables import (
    UNPARTITIONED_KEY,
    Table,
    belongs_to_partition,
    partition_of,
)
from tillhouse.sources.warehouse import Warehouse

# A catalog partition spec, as (column, value) pairs.
_PartitionSpec = tuple[tuple[str, str], ...]


def create_views(warehouse: Warehouse) -> list[str]:
    """Create a ``namespace_table`` temporary view of each table's current snapshot and return the view names."""
    views = {
        name.replace(".", "_"): warehouse.table(name)
        for name in warehouse.table_names()
    }
    for view, table in views.items():
        current_rows(table).createOrReplaceTempView(view)
    return list(views)


def register_tables(warehouse: Warehouse) -> list[str]:
    """Register tables and return their catalog names, skipping upsert changelogs, which SQL would misread."""
    table_names = [
        name
        for name in warehouse.table_names()
        if UPSERT_KEY not in warehouse.table(name).properties()
    ]
    return [register_table(warehouse, name) for name in table_names]


def create_catalog_namespace(warehouse: Warehouse, namespace: str) -> None:
    location = quote_sql_string(f"{warehouse.root}/{namespace}")
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {warehouse.catalog_name(namespace)} LOCATION {location}"
    )


def register_table(warehouse: Warehouse, name: str) -> str:
    """Register an external table in the session catalog, with its properties and column comments.

    The partition label is exposed as a column to enable partition pruning. A table with multiple batches, or
    multiple directories per partition, also gets a ``batch`` column. Call again after a write to point the catalog
    entry at the new directories. Returns the table's catalog name.
    """
    spark = warehouse.spark
    table = warehouse.table(name)
    qualified_name = warehouse.catalog_name(name)
    properties = table.properties() | {"warehouse": warehouse.root}
    partitions = _partition_locations(table)
    comments = properties.pop("column_comments", {})
    partition_cols = [column for column, _ in next(iter(partitions), ())]
    columns = [*table.read().dtypes, *[(column, "string") for column in partition_cols]]
    location = quote_sql_string(partitions.pop((), f"{table.path}/no_rows"))

    create_catalog_namespace(warehouse, name.partition(".")[0])
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"the catalog already lists {qualified_name}, and not as an external table"
        )
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.table(qualified_name).dtypes != columns
    ):
        if "tillhouse.warehouse" not in dict(
            spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        ):
            raise ValueError(
                f"the catalog already lists {qualified_name} with other columns; drop that entry first"
            )
        # Dropping an external table removes only its metadata, not the data files.
        spark.sql(f"DROP TABLE {qualified_name}")
    columns_ddl = ", ".join(
        f"`{column}` {dtype} COMMENT {quote_sql_string(comments.get(column, ''))}"
        for column, dtype in columns
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
    if partition_cols:
        _sync_partitions(spark, qualified_name, partitions)
    # Prefix the property keys because Spark reserves some names, such as owner.
    properties_ddl = ", ".join(
        f"{quote_sql_string(f'tillhouse.{key}')} = {quote_sql_string(value)}"
        for key, value in properties.items()
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ({properties_ddl})")
    spark.catalog.refreshTable(qualified_name)
    return qualified_name


def _partition_locations(table: Table) -> dict[_PartitionSpec, str]:
    """Map each catalog partition spec to its current directory."""
    folders = table.folders()
    specs = {
        key: (partition_of(folder),)
        for key, folder in folders.items()
        if belongs_to_partition(key, folder)
    }
    needs_batch_col = len(set(specs.values())) < len(folders) and folders.keys() != {
        UNPARTITIONED_KEY
    }
    return {
        specs.get(key, ())
        + ((("batch", key),) if needs_batch_col else ()): f"{table.path}/{folder}"
        for key, folder in folders.items()
    }


def _sync_partitions(
    spark: SparkSession, qualified_name: str, locations: dict[_PartitionSpec, str]
) -> None:
    def format_spec(spec: _PartitionSpec) -> str:
        return f"PARTITION ({', '.join(f'{column} = {quote_sql_string(value)}' for column, value in spec)})"

    existing_specs = {
        tuple(map(partition_of, row[0].split("/")))
        for row in spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
    }
    if add_clauses := [
        f"{format_spec(spec)} LOCATION {quote_sql_string(locations[spec])}"
        for spec in locations.keys() - existing_specs
    ]:
        spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(add_clauses)}")
    for spec in locations.keys() & existing_specs:
        spark.sql(
            f"ALTER TABLE {qualified_name} {format_spec(spec)} SET LOCATION {quote_sql_string(locations[spec])}"
        )
    if stale_specs := existing_specs - locations.keys():
        spark.sql(
            f"ALTER TABLE {qualified_name} DROP {', '.join(map(format_spec, stale_specs))}"
        )


def quote_sql_string(value: object) -> str:
    """Return the value as an escaped Spark SQL string literal."""
    text = str(value).lower() if isinstance(value, bool) else str(value)
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
