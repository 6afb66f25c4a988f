"""Streaming jobs that replay the exports, stopping and resuming the query between batches."""

from collections.abc import Iterator
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.keys import FINGERPRINT_COLUMNS
from loanloom.jobs.inputs import (
    EXTRACTS,
    FIRST,
    LATEST,
    LOAD_TIMES,
    SECOND,
    create_warehouse,
    stage_extract,
)
from loanloom.models.facts import FACT_LOAN
from loanloom.models.staging import filter_active
from loanloom.models.star import build_dimensions
from loanloom.operators.rows import union_all
from loanloom.plans.audit import FULL, INCREMENTAL
from loanloom.plans.runs import RunLog
from loanloom.scratch import new_scratch_path
from loanloom.session import create_local_dataframe
from loanloom.sources.exports import Exports, extract_table_name
from loanloom.sources.feeds import API, FEEDS, SQLSERVER
from loanloom.streaming import changes, deliveries, ingest, matches
from loanloom.streaming.replay import replay, replay_in_stored_order


def _iter_inbox_states(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the inbox path after writing delivery notices for the first two extracts, and again after the latest."""
    exports = Exports(spark, folder)
    inbox = new_scratch_path(spark, "inbox")
    for pending_extracts in ([FIRST, SECOND], [LATEST]):
        for extract_no, feed in product(pending_extracts, FEEDS.values()):
            path = exports.path(extract_table_name(feed, extract_no))
            deliveries.write_delivery_notice(
                spark, inbox, extract_no, feed, path, LOAD_TIMES[extract_no]
            )
        yield inbox


def stream_elt_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ELT pipeline as each extract arrives, restarting after the second, and return the loan facts."""
    warehouse = create_warehouse(spark)
    for inbox in _iter_inbox_states(spark, folder):
        deliveries.load_deliveries(warehouse, inbox).awaitTermination()
    return warehouse.mart(FACT_LOAN).read()


def stream_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Invoke the unattended loader twice; report each run's failed tests and whether its invocation raised an error."""
    warehouse, rows = create_warehouse(spark), []
    for inbox in _iter_inbox_states(spark, folder):
        last_run_no = RunLog(warehouse).last_finished_number()
        start_failed = False
        try:
            deliveries.load_unattended(warehouse, inbox)
        except deliveries.FailedRunsError:
            start_failed = True
        for run in RunLog(warehouse).finished_after(last_run_no):
            load_type = FULL if run.is_full else INCREMENTAL
            outcome = "failed" if run.failed_tests else "succeeded"
            failed_test_names = ",".join(run.failed_tests) or None
            rows.append(
                (
                    run.number,
                    run.load_time,
                    load_type,
                    outcome,
                    failed_test_names,
                    run.failure_count,
                    start_failed,
                )
            )
    return create_local_dataframe(
        spark,
        rows,
        "run_no int, load_time timestamp_ntz, load_type string, outcome string, failed_test_names string,"
        " failure_count bigint, start_failed boolean",
    )


def stream_stage_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all extracts into staging, deduplicating identical versions of a loan record."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    feeds = (
        union_all(exports.feed(feed, extract_no) for extract_no in EXTRACTS)
        for feed in (SQLSERVER, API)
    )
    replay(partial(ingest.stage_unseen_versions, warehouse), *feeds)
    return warehouse.staging(ingest.LOAN_VERSIONS).read().drop(*FINGERPRINT_COLUMNS)


def stream_api_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse streaming API responses into typed staging rows, quarantining invalid responses."""
    warehouse = create_warehouse(spark)
    replay(
        partial(ingest.stage_responses, warehouse), Exports(spark, folder).responses()
    )
    return warehouse.staging(ingest.API_RECORDS).read()


def stream_loan_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each loan's latest state from a stream of out-of-order versions and deletes; return the active loans."""
    warehouse = create_warehouse(spark)
    replay(
        partial(changes.keep_loan_states, warehouse), Exports(spark, folder).changes()
    )
    return filter_active(warehouse.mart(changes.LOAN_STATES).read())


def stream_daily_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Count versions, deletes and null-key rows in the change stream by update date and loan status."""
    warehouse = create_warehouse(spark)
    replay(
        partial(changes.count_daily_updates, warehouse),
        Exports(spark, folder).changes(),
    )
    return warehouse.mart(changes.DAILY_UPDATES).read()


def stream_fact_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich streaming changes with the latest extract's dimension keys, and count the missing keys per row."""
    warehouse = create_warehouse(spark)
    dimensions = build_dimensions(
        stage_extract(spark, folder, LATEST), LOAD_TIMES[LATEST]
    )
    replay(
        partial(changes.add_dimension_keys, warehouse, dimensions),
        Exports(spark, folder).changes(),
    )
    return warehouse.mart(changes.KEYED_CHANGES).read()


def stream_feed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match records for the same loan update across the two feed streams, and report whether they agree."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    replay(
        partial(matches.match_feeds, warehouse),
        exports.feed(SQLSERVER, LATEST),
        exports.feed(API, LATEST),
    )
    return warehouse.mart(matches.FEED_MATCHES).read()


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a status change log per loan from streaming versions, correcting it for late-arriving records."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    versions = exports.feed(SQLSERVER, LATEST).unionByName(
        exports.changes(), allowMissingColumns=True
    )
    statuses = versions.select("id", "last_updated", "loan_status", "is_deleted")
    replay(partial(changes.log_status_changes, warehouse), statuses)
    return warehouse.mart(changes.STATUS_CHANGES).read()


def stream_late_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the watermark to the change stream and return all rows, flagging those routed to the late table."""
    warehouse = create_warehouse(spark)
    replay_in_stored_order(
        partial(changes.divert_late_changes, warehouse),
        Exports(spark, folder).changes(),
    )
    return union_all(
        warehouse.staging(name).read()
        for name in (changes.TIMELY_CHANGES, changes.LATE_CHANGES)
    )
