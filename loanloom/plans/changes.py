"""Apply change data capture (CDC) records that arrive between extracts, possibly with schema drift."""

from pyspark.sql import DataFrame

from loanloom.models.loans import ACTION, get_applicable_changes, get_latest_per_loan
from loanloom.models.staging import LOAN_KEY
from loanloom.operators.incremental import filter_after_watermark
from loanloom.operators.schema_change import SchemaPolicy
from loanloom.plans.audit import FULL, INCREMENTAL, TableLoad, log_table_load
from loanloom.storage.table import Table


def load_after_watermark(
    table: Table, staged: DataFrame, policy: SchemaPolicy | str
) -> TableLoad:
    """Upsert the staged loans that are newer than the table's watermark. ``policy`` controls schema evolution."""
    batch = filter_after_watermark(staged, table.version().mark)
    return log_table_load(
        table.name,
        INCREMENTAL,
        table.upsert(batch, LOAN_KEY, replaced_keys=batch, policy=policy),
    )


def create_merge_target(table: Table, staged: DataFrame) -> TableLoad:
    """Initialize the target table for ``merge_changes`` with the latest row per loan, including deleted loans."""
    return log_table_load(
        table.name,
        FULL,
        table.replace(
            get_latest_per_loan(staged).selectExpr("*", f"'kept' AS {ACTION}")
        ),
    )


def merge_changes(table: Table, changes: DataFrame) -> TableLoad:
    """Upsert the latest staged change for each loan, ignoring stale versions.

    Deleted loans are kept as tombstones with ``is_deleted`` set, which prevents an older version from reinserting them.
    """
    return log_table_load(
        table.name,
        INCREMENTAL,
        table.upsert(get_applicable_changes(table.read(), changes), LOAN_KEY),
    )
