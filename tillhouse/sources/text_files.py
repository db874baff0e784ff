"""Read the lines of every CSV file in a folder, tagged with the original file name.

Spark's file source silently skips a name that starts with an underscore or a dot, and fails on one with a colon.
Such files are read from a copy with an escaped name. Hidden folders, where uploads are staged, are ignored.
"""

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.sources.files import Files

_UNREADABLE_NAME_PATTERN = r"\A[._]|:"


def copy_unreadable(spark: SparkSession, landing_dir: str, copies_dir: str) -> None:
    """Copy CSV files whose names Spark cannot read to ``copies_dir``, skipping those already copied."""
    landing = Files(spark, landing_dir)
    copies = Files(spark, copies_dir)
    copies.make_folder()
    existing_copies = set(copies.walk())
    for path in landing.walk():
        *folders, name = path.split("/")
        copy = "/".join([*folders, "~" + name.replace("%", "%25").replace(":", "%3A")])
        is_export = name.endswith(".csv") and not any(
            folder.startswith((".", "_")) for folder in folders
        )
        if (
            is_export
            and re.search(_UNREADABLE_NAME_PATTERN, name)
            and copy not in existing_copies
        ):
            temp_path = "/".join([*folders, f"_{uuid4().hex}"])
            landing.copy(path, f"{copies.location()}/{temp_path}")
            copies.move(temp_path, copy)


def read_csv_lines(
    make_reader: Callable[[], DataFrameReader | DataStreamReader],
    landing_dir: str,
    copies_dir: str,
) -> DataFrame:
    """Read each line with its ``file_name`` (relative to the landing folder), ``modified_at`` and split offset."""

    def read_folder(
        folder: str, predicate: Column, to_file_name: Callable[[Column], Column]
    ) -> DataFrame:
        df = (
            make_reader()
            .schema("line_text string")
            .text(folder, pathGlobFilter="*.csv", recursiveFileLookup=True)
        )
        root = _strip_scheme(F.lit(Files(df.sparkSession, folder).location()))
        relative_path = F.substr(
            _strip_scheme(_percent_decode(F.col("_metadata.file_path"))),
            F.length(root) + 2,
        )
        return df.filter(predicate).select(
            to_file_name(relative_path).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("split_start"),
            "line_text",
        )

    landing_df = read_folder(
        landing_dir,
        ~F.col("_metadata.file_name").rlike(_UNREADABLE_NAME_PATTERN),
        lambda path: path,
    )
    return landing_df.union(read_folder(copies_dir, F.lit(True), _decode_file_name))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_no`` that sorts in file order to the output of ``read_csv_lines``, without a shuffle.

    A split is always read sequentially by one task, so the values are stable across task retries.
    Another job may split the files differently and produce different values in the same order.
    """
    position = F.struct("split_start", F.monotonically_increasing_id().alias("row"))
    return lines_df.withColumn("line_no", position).drop("split_start")


def _decode_file_name(copy: Column) -> Column:
    folders, name = (
        F.regexp_extract(copy, r"(?s)\A(.*/|)~([^/]*)\z", group) for group in (1, 2)
    )
    return F.concat(folders, _percent_decode(name))


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _strip_scheme(path: Column) -> Column:
    return F.regexp_replace(path, r"\A[^:/]+:/+", "")
