"""Land unmodified copies of the sources in the raw namespace. A failed landing leaves the previous copy intact."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from loanloom.quality.readability import UnparseableValueError
from loanloom.scratch import materialize
from loanloom.session import in_parallel
from loanloom.sources.database import DatabaseTable, read_loan_table
from loanloom.sources.feeds import API, SQLSERVER, Feed, Sources, resolve_feeds
from loanloom.sources.parquet import files_signature
from loanloom.sources.responses import loan_records, parse_responses, rejected_responses
from loanloom.storage.table import SHORT_LIVED
from loanloom.storage.warehouse import RAW, Warehouse

REJECTED_RESPONSES = "api_rejected_responses"

logger = logging.getLogger(__name__)


def land(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, run_number: int | None = None
) -> DataFrame:
    """Overwrite a feed's raw table with ``rows``, regardless of schema, and return the stored data.

    A restarted run reuses the copy it already landed if the source files are unchanged.
    """
    warehouse.create_namespaces(RAW)
    table = warehouse.raw(feed.raw_table)
    signature = files_signature(rows) if run_number else None
    idempotency_key = [run_number, signature]
    if (
        signature is None
        or table.version().properties.get("landed_from") != idempotency_key
    ):
        table.replace(rows, {"landed_from": idempotency_key, SHORT_LIVED: True})
    return table.read()


def land_database(warehouse: Warehouse, source: DatabaseTable | str) -> DataFrame:
    """Overwrite the database feed's raw table from the live table or its exported files, and return the stored data."""
    return land(warehouse, SQLSERVER, read_loan_table(warehouse.spark, source))


def land_all(
    warehouse: Warehouse, sources: Sources, run_number: int | None = None
) -> Sources:
    """Land all sources in parallel. Downstream steps read the landed copies, so no source is queried twice."""
    tasks = (
        partial(land, warehouse, feed, raw_df, run_number)
        for feed, raw_df in resolve_feeds(sources)
    )
    return dict(zip(sources, in_parallel(warehouse.spark, tasks)))


def accept_responses(
    warehouse: Warehouse, responses: DataFrame, refuse_unreadable: bool = False
) -> DataFrame:
    """Quarantine malformed responses in the raw namespace and return the valid responses' records as the API feed.

    With ``refuse_unreadable``, malformed responses raise ``UnparseableValueError`` after they are quarantined.
    """
    warehouse.create_namespaces(RAW)
    parsed = materialize(parse_responses(responses))
    rejected_count = (
        warehouse.raw(REJECTED_RESPONSES).replace(rejected_responses(parsed)).row_count
    )
    if rejected_count:
        message = f"{rejected_count} responses are not JSON arrays; they are kept in {RAW}.{REJECTED_RESPONSES}"
        if refuse_unreadable:
            raise UnparseableValueError(message)
        logger.warning(message)
    return loan_records(parsed)


def land_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Overwrite the API feed's raw table with the records parsed from ``responses`` and return the stored data."""
    return land(warehouse, API, accept_responses(warehouse, responses))
