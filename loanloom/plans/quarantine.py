"""Staging that quarantines or fails on rows with unparseable dates or numbers instead of nulling the values."""

from functools import partial

from pyspark.sql import DataFrame

from loanloom.models.staging import validate_schema
from loanloom.operators.rows import union_all
from loanloom.plans.audit import FULL, log_table_load
from loanloom.quality.readability import (
    has_unparseable_value,
    raise_if_unparseable,
    stage_parseable,
    find_unparseable_values,
)
from loanloom.session import in_parallel
from loanloom.sources.feeds import Feed, Sources, resolve_feeds
from loanloom.storage.table import Table
from loanloom.storage.warehouse import Warehouse

ACCEPTED_TABLE = "stg_loans_accepted"


def get_quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table that stores a feed's rejected rows unmodified, so they can be corrected and resubmitted."""
    return warehouse.staging(f"quarantine_{feed.name}")


def stage_with_quarantine(
    warehouse: Warehouse, sources: Sources, fail: bool = False
) -> DataFrame:
    """Route each raw row to the accepted table or its feed's quarantine table, and return the unparseable values.

    With ``fail``, any unparseable value raises ``UnparseableValueError`` before anything is written.
    """
    feeds = resolve_feeds(sources)
    for feed, raw in feeds:
        validate_schema(raw, feed)
    if fail:
        raise_if_unparseable(sources)
    outputs = [
        (get_quarantine_table(warehouse, feed), raw.filter(has_unparseable_value(feed)))
        for feed, raw in feeds
    ]
    outputs.append(
        (
            warehouse.staging(ACCEPTED_TABLE),
            union_all(stage_parseable(raw, feed) for feed, raw in feeds),
        )
    )
    in_parallel(
        warehouse.spark, (partial(_replace, table, df) for table, df in outputs)
    )
    return find_unparseable_values(
        {feed.name: get_quarantine_table(warehouse, feed).read() for feed, _ in feeds}
    )


def _replace(table: Table, rows: DataFrame) -> None:
    log_table_load(table.name, FULL, table.replace(rows))
