"""Warehouse layout: a root directory with one subdirectory per namespace, each with one subdirectory per table."""

from pyspark.sql import SparkSession

from loanloom.storage.files import HadoopFileStore
from loanloom.storage.publication import Publication
from loanloom.storage.table import Table

# Namespaces for raw ingested data, cleaned data, and the data mart.
RAW = "raw"
STAGING = "stagings"
ANALYTICS = "analytics"
NAMESPACES = (RAW, STAGING, ANALYTICS)


class Warehouse:
    """A collection of tables under one root location, on any file system accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = HadoopFileStore(spark, location)
        self._handles: dict[str, Table] = {}

    @property
    def location(self) -> str:
        return self.files.root

    @property
    def publication(self) -> Publication:
        """The published directories read by external tools."""
        return Publication(self.files)

    def create_namespaces(self, *namespaces: str) -> None:
        """Create the given namespaces (all three by default) if they don't exist."""
        for namespace in namespaces or NAMESPACES:
            self.files.make_folder(namespace)

    def table(self, namespace: str, name: str) -> Table:
        table_dir = f"{namespace}/{name}"
        return self._handles.setdefault(
            table_dir, Table(self.spark, self.files, table_dir)
        )

    def raw(self, name: str) -> Table:
        return self.table(RAW, name)

    def staging(self, name: str) -> Table:
        return self.table(STAGING, name)

    def mart(self, name: str) -> Table:
        return self.table(ANALYTICS, name)

    def tables(self, namespace: str) -> list[Table]:
        """List the tables in a namespace that have at least one completed load."""
        tables = (
            self.table(namespace, name) for name in self.files.names_in(namespace)
        )
        return [table for table in tables if table.exists()]
