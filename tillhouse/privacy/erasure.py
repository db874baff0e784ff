"""Erase deleted users' IDs from all data files, including those of previous table versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.scratch import materialize, create_scratch_folder
from tillhouse.privacy.deletion import stored_deletions
from tillhouse.sources.copies import overwrite_files
from tillhouse.sources.files import Files
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

_KEY, _ID = "user_master_id", "source_user_id"


def erase_deleted_ids(warehouse: Warehouse) -> dict[str, int]:
    """Null out deleted users' source IDs in all user table files. Return the number of files rewritten per table.

    A user is considered deleted if they are in the deletion register or are masked in any of these tables.

    Previous table versions retain their data files, which still contain the IDs. Each affected file is overwritten
    with the same rows and those IDs nulled; no files are deleted. Do not run this while other jobs use the tables.
    An unreadable file, such as one truncated by a crash, might contain an ID, so it aborts the erasure with an
    error naming the file.
    """
    tables = {name: warehouse.table(name) for name in warehouse.table_names()}
    user_tables = {
        name: table
        for name, table in tables.items()
        if {_KEY, _ID} <= set(table.read([]).columns)
    }
    if not user_tables:
        return {}
    masked_dfs = [
        table.read().filter(F.col(_ID).isNull()) for table in user_tables.values()
    ]
    key_dfs = [
        df.select(_KEY)
        for df in (*masked_dfs, stored_deletions(warehouse))
        if df is not None
    ]
    deleted_keys = materialize(union_all(key_dfs).distinct())
    return {name: _erase(table, deleted_keys) for name, table in user_tables.items()}


def _erase(table: Table, deleted_keys: DataFrame) -> int:
    spark = table.spark
    files = Files(table.spark, table.path)
    paths = [
        f"{table.path}/{name}"
        for name in files.walk("data/")
        if name.endswith(".parquet")
    ]
    if not paths:
        return 0
    stored = spark.read.schema(table.read().schema).parquet(*paths)
    with_paths = stored.withColumns(
        {"path": F.col("_metadata.file_path"), "file": F.md5("_metadata.file_path")}
    )
    flagged = lookup(
        with_paths, deleted_keys.select(_KEY, F.lit(True).alias("is_erased")), [_KEY]
    )
    targets = materialize(
        flagged.filter(F.col("is_erased") & F.col(_ID).isNotNull())
        .select("file", "path")
        .distinct()
    )
    if not (file_count := targets.count()):
        return 0

    scratch_files = Files(spark, f"{create_scratch_folder(spark)}/files")
    masked = lookup(flagged, targets.select("file"), ["file"], "semi").withColumn(
        _ID, F.when(F.col("is_erased").isNull(), F.col(_ID))
    )
    writer = (
        masked.select(*stored.columns, "file")
        .repartition("file")
        .write.option("maxRecordsPerFile", 0)
    )
    writer.partitionBy("file").parquet(scratch_files.location())
    rewritten = spark.read.schema(f"{_KEY} string, file string").parquet(
        scratch_files.location()
    )
    sources = rewritten.select(
        "file", F.col("_metadata.file_path").alias("source")
    ).distinct()
    copy_pairs = materialize(
        sources.join(targets.withColumnRenamed("path", "target"), "file")
    )
    if copy_pairs.count() != file_count:
        raise RuntimeError(
            f"not every file of {table.path} has exactly one cleaned copy"
        )
    overwrite_files(copy_pairs)
    return file_count
