"""Trigger the full ELT pipeline whenever an extract is delivered.

Each feed writes its Parquet files to any location, then writes a single-line JSON notice to an inbox directory.
Deliveries are numbered from 1. A delivery is complete once every feed has sent its notice.
"""

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.sql import exprs, all_not_null, text
from loanloom.plans.elt import run_elt
from loanloom.plans.runs import Run, RunLog
from loanloom.sources.feeds import FEEDS, InvalidExtractError, Feed, read_feed
from loanloom.storage.files import HadoopFileStore
from loanloom.storage.table import Table
from loanloom.storage.warehouse import Warehouse
from loanloom.streaming.runner import MicroBatch, start, read_file_stream

DELIVERY_NOTICES = "delivery_notices"
NOTICE_SCHEMA = "delivery int, feed string, path string, load_time timestamp_ntz"


class FailedRunsError(RuntimeError):
    """Raised when data tests fail in one or more unattended runs. The tables are still loaded."""

    def __init__(self, runs: list[Run]):
        super().__init__(
            "; ".join(
                f"run {run.number} failed {', '.join(run.failed_tests)}" for run in runs
            )
        )
        self.runs = runs


def write_delivery_notice(
    spark: SparkSession,
    inbox: str,
    delivery_number: int,
    feed: Feed,
    path: str,
    load_time: datetime,
) -> None:
    """Write a notice that all of a feed's files for a delivery are available at ``path``."""
    notice = {
        "delivery": delivery_number,
        "feed": feed.name,
        "path": str(path),
        "load_time": load_time.isoformat(),
    }
    HadoopFileStore(spark, inbox).publish_json(
        f"{delivery_number}-{feed.name}-{uuid.uuid4().hex}.json", notice
    )


def load_deliveries(
    warehouse: Warehouse,
    inbox: str,
    every: str | None = None,
    publish: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Load each complete delivery once, in sequence order. A missing delivery blocks later ones.

    Data test failures are logged and recorded with the run, but don't stop the stream. A delivery with a missing column
    stops the stream before any table is written and is recorded as rejected. Since every delivery is a full extract,
    a restart resumes with the next one.

    Args:
        publish: Callback that makes the loaded tables available after each run. Must be idempotent.
    """
    spark = warehouse.spark
    notices_table = warehouse.raw(DELIVERY_NOTICES)
    run_log = RunLog(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        if (
            not batch.is_due_for(notices_table)
            and (last_run := run_log.last())
            and last_run.finished
        ):
            # This batch is a retry, so the stream may have stopped after a run finished but before it was published.
            publish()
        batch.append(notices_table, batch.rows)
        for delivery in _get_ready_deliveries(
            notices_table,
            max(run_log.last_loaded_delivery(), run_log.last_refused_delivery()),
        ):
            try:
                sources = {
                    name: read_feed(spark, feed, delivery[name])
                    for name, feed in FEEDS.items()
                }
            except InvalidExtractError as error:
                run_log.refuse(delivery.delivery, str(error))
                raise
            run_elt(warehouse, sources, delivery.load_time, delivery=delivery.delivery)
            publish()

    return start(
        warehouse,
        DELIVERY_NOTICES,
        read_file_stream(spark, inbox, NOTICE_SCHEMA, "json"),
        process_batch,
        every,
    )


def load_unattended(
    warehouse: Warehouse,
    inbox: str,
    every: str | None = None,
    publish: Callable[[], object] = lambda: None,
) -> None:
    """Run ``load_deliveries`` until it terminates, then raise ``FailedRunsError`` if any run failed its data tests."""
    run_log = RunLog(warehouse)
    previous_run_number = run_log.last_finished_number()
    load_deliveries(warehouse, inbox, every, publish).awaitTermination()
    failed_runs = [
        run for run in run_log.finished_after(previous_run_number) if run.failed_tests
    ]
    if failed_runs:
        raise FailedRunsError(failed_runs)


def _get_ready_deliveries(notices_table: Table, last_processed: int) -> list[Row]:
    """Return the consecutive complete deliveries after the last loaded or rejected one, each with a path per feed."""
    path_exprs = (
        f"max(path) FILTER (WHERE feed = {text(name)}) AS {name}" for name in FEEDS
    )
    complete_df = (
        notices_table.read()
        .filter(f"delivery > {last_processed}")
        .groupBy("delivery")
        .agg(*exprs("max(load_time) AS load_time", *path_exprs))
        .filter(all_not_null(["load_time", *FEEDS]))
    )
    return [
        row
        for expected, row in enumerate(
            sorted(complete_df.collect()), last_processed + 1
        )
        if row.delivery == expected
    ]
