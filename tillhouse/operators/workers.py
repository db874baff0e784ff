"""Make this package importable in the executors' Python workers."""

from functools import cache
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tillhouse.operators.scratch import create_scratch_folder
from tillhouse.sources.files import Files

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors once per session. No-op if supplied via ``--py-files``."""
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    files = Files(spark, create_scratch_folder(spark, lasting=True))
    archive_name = f"tillhouse-{uuid4().hex}.zip"
    files.write_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{files.location()}/{archive_name}")
