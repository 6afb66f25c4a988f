"""Jobs that stage the feeds, load the staging table incrementally, and apply changes and backfills."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import text
from loanloom.jobs.inputs import (
    EXTRACTS,
    FIRST,
    LATEST,
    LOAD_TIMES,
    SECOND,
    load_and_read_table,
    build_loaded_warehouse,
    create_warehouse,
    stage_extract,
)
from loanloom.models.loans import get_latest_per_loan
from loanloom.models.staging import (
    STAGING_TABLE,
    filter_active,
    stage_feed,
    stage_with_schema_drift,
)
from loanloom.operators.rows import union_all
from loanloom.operators.schema_change import SchemaChangeError, SchemaPolicy
from loanloom.plans.changes import (
    create_merge_target,
    load_after_watermark,
    merge_changes,
)
from loanloom.plans.elt import load_tables
from loanloom.plans.quarantine import stage_with_quarantine
from loanloom.plans.repair import repair_staging
from loanloom.plans.strict import STAGING_PER_SOURCE, load_staging_per_source
from loanloom.quality.monitoring import preview_next_batch
from loanloom.quality.profile import count_non_nulls
from loanloom.session import in_parallel
from loanloom.sources.exports import Exports
from loanloom.sources.feeds import API, SQLSERVER

logger = logging.getLogger(__name__)


def stg_sqlserver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first extract's SQL Server feed as typed staging rows."""
    return stage_feed(Exports(spark, folder).feed(SQLSERVER, FIRST), SQLSERVER)


def stg_api(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first extract's API feed as typed staging rows."""
    return stage_feed(Exports(spark, folder).feed(API, FIRST), API)


def stg_loans_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging table after a full load of the first extract: the union of both feeds, tagged by source."""
    warehouse = create_warehouse(spark)
    load_tables(
        warehouse,
        Exports(spark, folder).extract_as_delivered(FIRST),
        LOAD_TIMES[FIRST],
        [STAGING_TABLE],
    )
    return warehouse.staging(STAGING_TABLE).read()


def stg_loans_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging table after upserting each extract's rows above the watermark by loan."""
    return load_and_read_table(spark, folder, STAGING_TABLE, EXTRACTS)


def stg_incremental_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the second load's incremental batch, showing whether each row inserts or replaces a loan."""
    return preview_next_batch(
        stage_extract(spark, folder, FIRST), stage_extract(spark, folder, SECOND)
    )


def stg_per_source_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all extracts with per-feed watermarks and keys, so that a lagging feed isn't skipped."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    for extract_no in EXTRACTS:
        load_staging_per_source(warehouse, exports.extract(extract_no))
    return warehouse.staging(STAGING_PER_SOURCE).read()


def stg_repair_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Use the latest extract to backfill rows the watermark skipped in any load, and return the repaired loans."""
    warehouse = build_loaded_warehouse(spark, folder, STAGING_TABLE, EXTRACTS)
    return repair_staging(warehouse, Exports(spark, folder).extract(LATEST))


def stg_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the first extract, quarantine malformed rows, and return the dates and numbers that failed to parse."""
    return stage_with_quarantine(
        create_warehouse(spark), Exports(spark, folder).extract(FIRST)
    )


def loans_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per loan across both feeds of the latest extract, including soft deletes."""
    return get_latest_per_loan(stage_extract(spark, folder, LATEST))


def merge_loan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a month of SQL Server changes into a table with one row per loan, and return the active loans."""
    exports = Exports(spark, folder)
    table = create_warehouse(spark).staging("merged_loans")
    create_merge_target(table, stage_feed(exports.feed(SQLSERVER, LATEST), SQLSERVER))
    merge_changes(table, stage_with_schema_drift(exports.changes(), SQLSERVER))
    return filter_active(table.read())


def _load_changed_layout(
    spark: SparkSession, folder: str, policy: SchemaPolicy
) -> tuple[DataFrame, bool]:
    """Try to load SQL Server changes with schema drift; return the staging table and whether they were applied."""
    exports = Exports(spark, folder)
    table = create_warehouse(spark).staging(STAGING_TABLE)
    table.replace(stage_feed(exports.feed(SQLSERVER, LATEST), SQLSERVER))
    try:
        load_after_watermark(
            table, stage_with_schema_drift(exports.changes(), SQLSERVER), policy
        )
    except SchemaChangeError as error:
        logger.warning("%s", error)
        return table.read(), False
    return table.read(), True


def schema_change_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Load changes that add and drop columns, evolving the target schema to match, and return the table."""
    df, _ = _load_changed_layout(spark, folder, SchemaPolicy.SYNC_ALL_COLUMNS)
    return df


def schema_change_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Load changes with schema drift under each policy, and report the resulting columns and non-null counts."""

    def evaluate_policy(policy: SchemaPolicy) -> DataFrame:
        df, applied = _load_changed_layout(spark, folder, policy)
        return count_non_nulls(df).selectExpr(
            f"{text(policy.value)} AS policy",
            "column_name",
            f"{applied} AS applied",
            "row_count",
            "non_null_count",
        )

    return union_all(
        in_parallel(
            spark, (partial(evaluate_policy, policy) for policy in SchemaPolicy)
        )
    )
