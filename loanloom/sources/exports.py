"""Reader for a directory of Parquet exports: numbered extracts of both feeds, change records, and API responses."""

from collections.abc import Iterable
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.schemas import CHANGES_SCHEMA, RESPONSES_SCHEMA
from loanloom.session import in_parallel
from loanloom.sources.feeds import FEEDS, Feed, Sources, read_as_delivered, read_feed


def extract_table_name(feed: Feed, extract_number: int) -> str:
    """Return a feed's table name in the given extract."""
    return f"{feed.export_name}_{extract_number}"


class Exports:
    """Reads ``<folder>/<table>.parquet``, which may be a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, or infer the schema at the cost of reading a Parquet footer first."""
        reader = self._spark.read if schema is None else self._spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def feed(self, feed: Feed, extract_number: int) -> DataFrame:
        """Read one feed from an extract with its declared schema. Raises if any file lacks a required column."""
        return read_feed(
            self._spark, feed, self.path(extract_table_name(feed, extract_number))
        )

    def extract(self, extract_number: int) -> Sources:
        """Read a full extract of all feeds with their declared schemas."""
        read_jobs = (
            partial(self.feed, feed, extract_number) for feed in FEEDS.values()
        )
        return dict(zip(FEEDS, in_parallel(self._spark, read_jobs)))

    def extract_as_delivered(self, extract_number: int) -> Sources:
        """Read a full extract with inferred schemas, so that a load can ingest new columns and detect missing ones."""
        paths = (
            self.path(extract_table_name(feed, extract_number))
            for feed in FEEDS.values()
        )
        read_jobs = (partial(read_as_delivered, self._spark, path) for path in paths)
        return dict(zip(FEEDS, in_parallel(self._spark, read_jobs)))

    def extract_tables(self, extract_numbers: Iterable[int]) -> dict[str, DataFrame]:
        """Return every feed's table in the given extracts, keyed by table name."""
        return {
            extract_table_name(*args): self.feed(*args)
            for args in product(FEEDS.values(), extract_numbers)
        }

    def changes(self) -> DataFrame:
        """Read the change records (row versions) that the database sent between extracts."""
        return self.table("sqlsrv_changes", CHANGES_SCHEMA)

    def responses(self) -> DataFrame:
        """Read the unparsed API responses."""
        return self.table("api_responses", RESPONSES_SCHEMA)
