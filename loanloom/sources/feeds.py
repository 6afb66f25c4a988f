"""Registry of loan feeds: their names, raw tables and date formats."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.functions.parsing import parse_date, parse_swapped_date
from loanloom.schemas import API_SCHEMA, DATE_COLUMNS, RAW_COLUMNS, SQLSERVER_SCHEMA
from loanloom.sources.parquet import read_common_columns

# Raw DataFrames keyed by feed name: the input to every load.
Sources = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Feed:
    """A source system that delivers loan data.

    Attributes:
        name: the ``source_system`` value of its staged rows.
        raw_table: its landing table in the raw namespace.
        export_name: the base name of its export files.
        schema: its expected schema.
        date_readers: the SQL expression that parses each date or timestamp column stored as a string.
    """

    name: str
    raw_table: str
    export_name: str
    schema: StructType
    date_readers: Mapping[str, str]


SQLSERVER = Feed(
    name="sqlserver",
    raw_table="sqlsrv_loan_data",
    export_name="sqlsrv_loans",
    schema=SQLSERVER_SCHEMA,
    date_readers={
        **{column: parse_date(column, "MM/DD/YYYY") for column in DATE_COLUMNS},
        "issue_date": parse_swapped_date("issue_date"),
    },
)
API = Feed(
    name="api",
    raw_table="api_loan_data",
    export_name="api_loans",
    schema=API_SCHEMA,
    date_readers={
        column: parse_date(column, "DD-MM-YYYY")
        for column in (*DATE_COLUMNS, "last_updated")
    },
)
FEEDS = {feed.name: feed for feed in (SQLSERVER, API)}


class InvalidExtractError(ValueError):
    """Raised when a ``feed`` is absent from an extract or has ``missing_columns``."""

    def __init__(self, feed: Feed, missing_columns: Sequence[str] = ()):
        reason = (
            f"lacks the columns {', '.join(missing_columns)}"
            if missing_columns
            else "is missing"
        )
        super().__init__(f"feed {feed.name} {reason}")
        self.feed = feed.name
        self.missing_columns = tuple(missing_columns)


def resolve_feeds(sources: Sources) -> list[tuple[Feed, DataFrame]]:
    """Pair each source DataFrame with its feed. Raises ``ValueError`` on empty input or unknown feed names."""
    if not sources or sources.keys() - FEEDS.keys():
        raise ValueError(
            f"sources must be named among {sorted(FEEDS)}, got {sorted(sources)}"
        )
    return [(FEEDS[name], df) for name, df in sources.items()]


def validate_schema(raw_df: DataFrame, feed: Feed) -> None:
    """Raise ``InvalidExtractError`` if the DataFrame is missing any of ``RAW_COLUMNS``."""
    missing_columns = [column for column in RAW_COLUMNS if column not in raw_df.columns]
    if missing_columns:
        raise InvalidExtractError(feed, missing_columns)


def validate_extract(sources: Sources) -> None:
    """Raise ``InvalidExtractError`` if any feed or required column is missing."""
    for feed, raw_df in resolve_feeds(sources):
        validate_schema(raw_df, feed)
    for name, feed in FEEDS.items():
        if name not in sources:
            raise InvalidExtractError(feed)


def read_as_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed's Parquet files with their inferred schema, dropping expected columns that any file lacks."""
    return read_common_columns(spark, path, RAW_COLUMNS)


def read_feed(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read a feed's Parquet files with its declared schema.

    An explicit schema would silently fill missing columns with nulls, so the files' columns are validated first.
    """
    validate_schema(read_as_delivered(spark, path), feed)
    return spark.read.schema(feed.schema).parquet(path)
