"""A file-based warehouse with one folder per namespace and one subfolder per table."""

from uuid import uuid4

from pyspark.sql import SparkSession

from tillhouse.operators.scratch import create_scratch_folder
from tillhouse.sources.files import Files
from tillhouse.sources.tables import Partition, Table


class Warehouse:
    """Tables stored under ``root``, which defaults to a scratch folder that lasts as long as the application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._files = Files(spark, root or create_scratch_folder(spark))
        self.root = self._files.location()
        self._catalog_prefix = "" if root else f"scratch_{uuid4().hex[:12]}_"

    def catalog_name(self, name: str) -> str:
        """Return the SQL catalog name of ``namespace.table``. Scratch warehouses add a prefix to avoid collisions."""
        return self._catalog_prefix + name

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace if it doesn't exist."""
        self._files.make_folder(namespace)

    def table(self, name: str, partition: Partition | None = None) -> Table:
        """Return the table named ``namespace.table``. Only writers need to specify ``partition``."""
        return Table(self.spark, f"{self.root}/{name.replace('.', '/')}", partition)

    def table_names(self) -> list[str]:
        """List every table with a committed version, as ``namespace.table``."""
        names = [
            f"{ns}.{name}"
            for ns in self._files.names("*")
            for name in self._files.names(f"{ns}/*")
        ]
        return [name for name in names if self.table(name).exists()]
