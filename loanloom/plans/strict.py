"""Stricter alternatives to the standard load, each addressing one of its known limitations.

The standard load shares one watermark across feeds, never removes deleted loans from the facts, keeps only the
last closed version of a borrower, and duplicates the loans of borrowers with conflicting records.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs
from loanloom.models.customers import build_latest_customers
from loanloom.models.dimensions import CUSTOMER, DIMENSIONS, Dimension
from loanloom.models.facts import (
    FACT_LOAN,
    FACT_LOAN_DESCRIPTION,
    base_facts_without_deleted_loans,
    build_strict_loan_facts,
)
from loanloom.models.loans import get_current_loans
from loanloom.models.staging import LOAN_KEY, STAGING_TABLE, stage_feed, stage_all
from loanloom.operators.incremental import filter_after_watermark
from loanloom.operators.rows import greatest_per_key, union_all
from loanloom.operators.scd2 import compute_history_changes
from loanloom.plans.audit import (
    FULL,
    INCREMENTAL,
    TableLoad,
    log_table_load,
    log_skipped_load,
)
from loanloom.plans.elt import RunReport, check_mart
from loanloom.plans.followers import UpstreamTracker
from loanloom.plans.tables import dimension_properties
from loanloom.session import in_parallel
from loanloom.sources.feeds import Sources, validate_extract, resolve_feeds
from loanloom.storage.warehouse import Warehouse

STAGING_PER_SOURCE = "stg_loans_per_source"
FACT_BASE_WITH_DELETES = "fact_base_with_deletes"
CUSTOMER_HISTORY = "dim_customer_history"


def load_staging_per_source(warehouse: Warehouse, sources: Sources) -> TableLoad:
    """Load staging with a watermark and key per feed, so a lagging feed is not skipped or overwritten by the other."""
    table = warehouse.staging(STAGING_PER_SOURCE)
    if not table.exists():
        return log_table_load(table.name, FULL, table.replace(stage_all(sources)))
    watermarks = dict(
        table.read().groupBy("source_system").agg(*exprs("max(last_updated)")).collect()
    )
    batch = union_all(
        filter_after_watermark(stage_feed(raw, feed), watermarks.get(feed.name))
        for feed, raw in resolve_feeds(sources)
    )
    return log_table_load(
        table.name,
        INCREMENTAL,
        table.upsert(batch, ["source_system", *LOAN_KEY], replaced_keys=batch),
    )


def load_base_facts_with_deletes(warehouse: Warehouse) -> TableLoad:
    """Apply the latest staging batches to a base fact table that drops soft-deleted loans until they are restored.

    A staging batch contains every staged row for its loans, so the batch alone determines which loans to drop.
    """
    table = warehouse.mart(FACT_BASE_WITH_DELETES)
    tracker = UpstreamTracker(table, warehouse.staging(STAGING_TABLE))
    if tracker.needs_rebuild:
        facts = base_facts_without_deleted_loans(tracker.leading_rows())
        return log_table_load(table.name, FULL, table.replace(facts, tracker.caught_up))
    batch = tracker.added_rows()
    change = table.upsert(
        base_facts_without_deleted_loans(batch),
        LOAN_KEY,
        tracker.caught_up,
        replaced_keys=batch,
    )
    return log_table_load(table.name, INCREMENTAL, change)


def load_customer_history(
    warehouse: Warehouse, sources: Sources, load_time: datetime
) -> TableLoad:
    """Merge a full extract into an SCD Type 2 customer dimension that keeps every version. Idempotent per load time."""
    validate_extract(sources)
    table = warehouse.mart(CUSTOMER_HISTORY)
    snapshot = build_latest_customers(stage_all(sources), load_time)
    properties = {"load_time": load_time.isoformat()}
    if not table.exists():
        return log_table_load(table.name, FULL, table.replace(snapshot, properties))
    last_load_time = datetime.fromisoformat(table.version().properties["load_time"])
    if load_time < last_load_time:
        raise ValueError(
            f"{table.name} was loaded at {last_load_time}; a load at {load_time} would make versions overlap"
        )
    if load_time == last_load_time:
        return log_skipped_load(table)
    changes = compute_history_changes(table.read(), snapshot, CUSTOMER.key, load_time)
    return log_table_load(
        table.name,
        INCREMENTAL,
        table.upsert(changes, [CUSTOMER.key, "valid_from"], properties),
    )


def load_strict_star(
    warehouse: Warehouse, sources: Sources, load_time: datetime
) -> RunReport:
    """Rebuild and test a star schema with one fact row per current loan and one dimension row per key.

    It writes to the standard table names, so use a separate warehouse.
    """
    validate_extract(sources)
    staged = stage_all(sources)

    def overwrite_table(name: str, df: DataFrame, properties: dict) -> TableLoad:
        return log_table_load(name, FULL, warehouse.mart(name).replace(df, properties))

    outputs = [
        (
            dim.table,
            _deduplicate_dimension(dim, staged, load_time),
            dimension_properties(dim),
        )
        for dim in DIMENSIONS
    ]
    outputs.append(
        (
            FACT_LOAN,
            build_strict_loan_facts(get_current_loans(staged)),
            {"description": FACT_LOAN_DESCRIPTION},
        )
    )
    loads = in_parallel(
        warehouse.spark, (partial(overwrite_table, *output) for output in outputs)
    )
    return RunReport(loads, check_mart(warehouse))


def _deduplicate_dimension(
    dimension: Dimension, staged: DataFrame, load_time: datetime
) -> DataFrame:
    """Return one row per dimension key, dropping older borrower rows and deduplicating grade pairs that share a key."""
    if dimension is CUSTOMER:
        return build_latest_customers(staged, load_time)
    df = dimension.rows(staged, load_time)
    return (
        greatest_per_key(df, [dimension.key], dimension.tracked)
        if dimension.tracked
        else df
    )
