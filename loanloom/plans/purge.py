"""Purge borrowers who are soft-deleted in or missing from the sources, without rebuilding the warehouse."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs, text
from loanloom.models.dimensions import CUSTOMER
from loanloom.models.facts import FACT_BASE, FACT_LOAN
from loanloom.models.staging import STAGING_TABLE, filter_active, stage_all
from loanloom.operators.incremental import with_keys
from loanloom.operators.rows import union_all
from loanloom.plans.followers import backfill_properties
from loanloom.plans.tables import get_stored_table
from loanloom.scratch import materialize, measured
from loanloom.sources.feeds import Sources, validate_extract
from loanloom.storage.warehouse import Warehouse

# The borrower key column of each table, in deletion order. The loan facts hold only the hashed key, so they are
# purged first, while a retry can still find the borrower's id in the other tables.
BORROWER_COLUMNS = {
    FACT_LOAN: CUSTOMER.key,
    FACT_BASE: "member_id",
    CUSTOMER.table: "customer_id",
    STAGING_TABLE: "member_id",
}
_COUNT_NAMES = {
    STAGING_TABLE: "staging_rows",
    CUSTOMER.table: "customer_rows",
    FACT_BASE: "base_rows",
}

logger = logging.getLogger(__name__)


class PurgeResult(NamedTuple):
    """The purged borrowers, and the superseded directories that must expire before every copy of their rows is gone."""

    departed: DataFrame
    folders_to_expire: list[str]


def find_departed_borrowers(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Return the stored borrowers that have no active row in a full extract, with their row count per table."""
    validate_extract(sources)
    occurrences = union_all(
        get_stored_table(warehouse, name)
        .read()
        .selectExpr(f"{BORROWER_COLUMNS[name]} AS member_id", f"{text(name)} AS at")
        for name in _COUNT_NAMES
    ).union(filter_active(stage_all(sources)).selectExpr("member_id", "'extract'"))
    count_exprs = (
        f"count_if(at = {text(name)}) AS {column}"
        for name, column in _COUNT_NAMES.items()
    )
    row_counts = occurrences.groupBy("member_id").agg(
        *exprs(*count_exprs, "any(at = 'extract') AS is_present")
    )
    departed = materialize(
        row_counts.filter("member_id IS NOT NULL AND NOT is_present").selectExpr(
            "*", f"{CUSTOMER.hashed_key} AS {CUSTOMER.key}"
        )
    )
    facts = with_keys(
        warehouse.mart(FACT_LOAN).read().select(CUSTOMER.key), departed, [CUSTOMER.key]
    )
    return departed.join(
        facts.groupBy(CUSTOMER.key).count(), CUSTOMER.key, "left"
    ).selectExpr("member_id", *_COUNT_NAMES.values(), "coalesce(count, 0) AS fact_rows")


def purge_departed(warehouse: Warehouse, sources: Sources) -> PurgeResult:
    """Delete the borrowers returned by ``find_departed_borrowers`` from all four tables. Rerun if interrupted.

    Earlier table versions can't be read afterwards. Superseded directories written by this ``warehouse`` instance are
    deleted; those from earlier processes are only reported, because the library deletes nothing else.
    """
    departed, borrower_count = measured(
        find_departed_borrowers(warehouse, sources), "count(*)"
    )
    keys_df = departed.selectExpr(
        "member_id",
        "member_id AS customer_id",
        f"{CUSTOMER.hashed_key} AS {CUSTOMER.key}",
    )
    folders_to_expire = []
    for name, column in BORROWER_COLUMNS.items():
        table = get_stored_table(warehouse, name)
        if borrower_count:
            rows_removed = table.delete(
                keys_df, [column], backfill_properties(table)
            ).rows_removed
            logger.info(
                "%s | purge | %d rows of %d borrowers removed",
                name,
                rows_removed,
                borrower_count,
            )
        table.erase_own_unused_folders()
        folders_to_expire += table.unused_folders(keep_versions=1)
    return PurgeResult(departed, folders_to_expire)
