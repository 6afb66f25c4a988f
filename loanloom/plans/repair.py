"""Backfill rows the watermark skipped: late-arriving rows and corrections with an unchanged update timestamp."""

from pyspark.sql import DataFrame

from loanloom.models.staging import LOAN_KEY, STAGING_TABLE, stage_all
from loanloom.operators.diff import diff_by_key
from loanloom.operators.incremental import with_keys
from loanloom.plans.audit import INCREMENTAL, log_table_load
from loanloom.plans.followers import backfill_properties
from loanloom.scratch import materialize
from loanloom.sources.feeds import Sources
from loanloom.storage.warehouse import Warehouse


def find_missed_loans(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the loans in a staged extract that are 'missing' or 'outdated' in the stored data."""
    differences = diff_by_key(
        stored,
        staged,
        LOAN_KEY,
        carried=["last_updated"],
        measures=[
            "max(last_updated) FILTER (WHERE old_copies > 0) AS stored_last_updated",
            "max(last_updated) FILTER (WHERE new_copies > 0) AS extract_last_updated",
        ],
    )
    return differences.filter("new_rows > 0").selectExpr(
        "loan_id",
        "if(old_rows = 0, 'missing', 'outdated') AS reason",
        "old_rows AS stored_rows",
        "new_rows AS extract_rows",
        "stored_last_updated",
        "extract_last_updated",
    )


def repair_staging(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Upsert the last loaded extract's missed loans into staging and return the ``find_missed_loans`` report.

    The backfilled rows are below the standard fact tables' watermarks, so those tables only pick them up on a rebuild.
    """
    table = warehouse.staging(STAGING_TABLE)
    staged = stage_all(sources)
    missed = materialize(find_missed_loans(table.read(), staged))
    if not missed.isEmpty():
        batch = with_keys(staged, missed, LOAN_KEY)
        log_table_load(
            table.name,
            INCREMENTAL,
            table.upsert(
                batch, LOAN_KEY, backfill_properties(table), replaced_keys=missed
            ),
        )
    return missed
