"""Test streaming jobs with late and duplicate records, and with a crash injected after each table write."""

import uuid
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from loanloom.jobs.inputs import LOAD_TIMES
from loanloom.jobs.streams import stream_late_cutoff
from loanloom.models.staging import STAGING_TABLE, filter_active
from loanloom.models.star import build_dimensions
from loanloom.operators.incremental import MIN_WATERMARK
from loanloom.plans.audit import AUDIT_TABLE
from loanloom.plans.runs import RunLog
from loanloom.schemas import (
    API_SCHEMA,
    CHANGES_SCHEMA,
    RESPONSES_SCHEMA,
    SQLSERVER_SCHEMA,
)
from loanloom.sources.feeds import API, SQLSERVER
from loanloom.storage.files import HadoopFileStore
from loanloom.storage.table import Table
from loanloom.storage.warehouse import Warehouse
from loanloom.streaming import changes, deliveries, ingest, matches
from loanloom.streaming.runner import (
    COMPACT_AT_PARTS,
    MicroBatch,
    start,
    read_file_stream,
)
from tests.support.compare import assert_rows
from tests.support.loans import database_loan, day, service_loan, make_staged_loans
from tests.support.odd_exports import write_table
from tests.support.shuffles import count_shuffled_rows


class CrashingFiles(HadoopFileStore):
    """File store that fails once per table, right after publishing, so Spark replays a partially written batch."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.crashed = set()

    def publish(self, temp_path, target_path):
        super().publish(temp_path, target_path)
        table_name = target_path.split("/")[1]
        if table_name not in self.crashed:
            self.crashed.add(table_name)
            raise OSError("crash on purpose")


@pytest.fixture
def run_batches(warehouse, tmp_path):
    """Run a job on each batch (one list of records per input stream), restarting it after every injected crash."""
    spark = warehouse.spark

    def run(job, schemas, *batches):
        input_dirs = [tmp_path / f"inbox{i}" for i in range(len(schemas))]
        for batch in batches:
            for input_dir, schema, rows in zip(input_dirs, schemas, batch):
                input_dir.mkdir(exist_ok=True)
                write_table(input_dir, uuid.uuid4().hex, rows, schema)
            crashing_warehouse = Warehouse(spark, warehouse.location)
            crashing_warehouse.files = CrashingFiles(spark, warehouse.location)
            streams = [
                read_file_stream(spark, input_dir, schema)
                for input_dir, schema in zip(input_dirs, schemas)
            ]
            while crashes(job(crashing_warehouse, *streams)):
                pass
            assert crashing_warehouse.files.crashed

    return run


def crashes(query):
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if "crash on purpose" not in str(exc):
            raise
        return True
    return False


def test_responses_are_staged_or_quarantined_exactly_once(warehouse, run_batches):
    # The second body is deliberately truncated.
    valid, malformed, duplicate = (
        {"response_id": response_id, "fetched_at": day(1), "body": body}
        for response_id, body in enumerate(['[{"id": 7}]', '[{"id"', '[{"id": 7}]'])
    )
    run_batches(
        ingest.stage_responses, [RESPONSES_SCHEMA], [[valid, malformed]], [[duplicate]]
    )
    assert_rows(
        warehouse.staging(ingest.API_RECORDS).read().select("response_id", "loan_id"),
        [(0, "7"), (2, "7")],
    )
    assert_rows(
        warehouse.staging(ingest.QUARANTINED_RESPONSES).read(), [malformed.values()]
    )


def test_late_duplicate_with_different_number_formatting_is_dropped(
    warehouse, run_batches
):
    first = [database_loan(None, None, dti="0", loan_amount="1,200.00")] * 2, []
    second = [database_loan(None, None, dti="-0", loan_amount="1200")], [
        service_loan(1)
    ]
    run_batches(
        ingest.stage_unseen_versions, [SQLSERVER_SCHEMA, API_SCHEMA], first, second
    )
    assert_rows(
        warehouse.staging(ingest.LOAN_VERSIONS).read().select("loan_id"),
        [[None], ["1"]],
    )


def test_stale_version_does_not_overwrite_or_undelete_loan(warehouse, run_batches):
    first = [
        database_loan(1, 5),
        database_loan(2, 5, is_deleted=True),
        database_loan(3, 5),
    ]
    second = [database_loan(1, 4), database_loan(2, 4), database_loan(3, 6)]
    run_batches(changes.keep_loan_states, [CHANGES_SCHEMA], [first], [second])
    active_df = filter_active(warehouse.mart(changes.LOAN_STATES).read())
    assert_rows(
        active_df.selectExpr("loan_id", "day(last_updated)"), [("1", 5), ("3", 6)]
    )


def test_late_row_is_counted_once_on_its_event_date(warehouse, run_batches):
    first = [database_loan(1, 1), database_loan(1, 30), {}]
    second = [database_loan(None, 1, is_deleted=True), {}]
    run_batches(changes.count_daily_updates, [CHANGES_SCHEMA], [first], [second])
    assert_rows(
        warehouse.mart(changes.DAILY_UPDATES).read(),
        [
            (day(1).date(), "Current", 2, 1, 1, 20_000.0),
            (day(30).date(), "Current", 1, 0, 0, 10_000.0),
            (None, None, 2, 0, 2, None),
        ],
    )


def test_dimension_lookup_does_not_fan_out_when_member_has_multiple_rows(
    warehouse, run_batches
):
    staged_df = make_staged_loans(
        warehouse.spark, [database_loan(1), database_loan(2, emp_title="Chef")]
    )
    dimensions = build_dimensions(staged_df, LOAD_TIMES[1])
    run_batches(
        lambda target, stream: changes.add_dimension_keys(target, dimensions, stream),
        [CHANGES_SCHEMA],
        [[database_loan(3), database_loan(4, member_id=2, grade=None)]],
    )
    assert_rows(
        warehouse.mart(changes.KEYED_CHANGES).read().select("loan_id", "missing_keys"),
        [("3", 0), ("4", 2)],
    )


def test_late_versions_insert_update_and_delete_status_changes(warehouse, run_batches):
    def make_version(loan_id, updated_day, status):
        return database_loan(loan_id, updated_day, loan_status=status)

    first = [
        make_version(1, 1, "A"),
        make_version(1, 9, "B"),
        make_version(2, 1, "B"),
        make_version(2, 9, "A"),
        make_version(3, 9, "A"),
    ]
    second = [make_version(1, 5, "B"), make_version(2, 9, "B"), make_version(3, 1, "B")]
    run_batches(changes.log_status_changes, [CHANGES_SCHEMA], [first], [second])
    expected = [("1", day(5), day(1), "A", "B"), ("3", day(9), day(1), "B", "A")]
    assert_rows(warehouse.mart(changes.STATUS_CHANGES).read(), expected)


def test_feed_records_match_regardless_of_arrival_order(warehouse, run_batches):
    first = [database_loan(1, 10), database_loan(3, 10)], [
        service_loan(2, 7),
        service_loan(3, 10),
    ]
    second = [database_loan(2, 10)] * 2, [
        service_loan(1, 13),
        service_loan(1, 14),
        service_loan(2, 7),
    ]
    run_batches(matches.match_feeds, [SQLSERVER_SCHEMA, API_SCHEMA], first, second)
    matched_df = (
        warehouse.mart(matches.FEED_MATCHES)
        .read()
        .selectExpr("loan_id", "day(api_updated)")
    )
    assert_rows(matched_df, [("1", 13), ("3", 10), *[("2", 7)] * 4])


def test_rows_at_or_before_watermark_are_routed_to_late_table(warehouse, run_batches):
    first = [database_loan(1, 5), database_loan(2, 3)]
    second = [database_loan(3, 5), database_loan(4, 6), database_loan(5, None)]
    run_batches(changes.divert_late_changes, [CHANGES_SCHEMA], [first], [second])
    assert_rows(
        warehouse.staging(changes.TIMELY_CHANGES).read().select("loan_id"),
        ["1", "2", "4"],
    )
    late_df = warehouse.staging(changes.LATE_CHANGES).read()
    assert_rows(late_df.select("loan_id", "mark"), [("3", day(5)), ("5", day(5))])


@pytest.mark.parametrize(
    "cuts", [(0, 9), (0, 1, 3, 4, 9)], ids=["one file", "four files"]
)
def test_late_cutoff_is_independent_of_file_boundaries(spark, tmp_path, cuts):
    rows = [
        database_loan(i, updated_day)
        for i, updated_day in enumerate([3, 5, 1, 4, 5, 8, 9, None, 7])
    ]
    (tmp_path / "sqlsrv_changes.parquet").mkdir()
    for begin, end in pairwise(cuts):
        write_table(
            tmp_path / "sqlsrv_changes.parquet",
            f"part-{begin}",
            rows[begin:end],
            CHANGES_SCHEMA,
        )
    watermarks = [MIN_WATERMARK] * 3 + [day(5)] * 3 + [day(8)] * 3
    late_flags = [False, False, False, True, True, False, False, True, True]
    assert_rows(
        stream_late_cutoff(spark, tmp_path).select("loan_id", "mark", "is_late"),
        zip("012345678", watermarks, late_flags),
    )


def test_batch_is_read_once_across_multiple_actions(warehouse, tmp_path):
    rows_read = warehouse.spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    warehouse.spark.range(5).write.parquet(str(tmp_path / "inbox"))
    stream = read_file_stream(
        warehouse.spark, tmp_path / "inbox", "id long"
    ).mapInArrow(count_rows, "id long")
    start(
        warehouse,
        "things",
        stream,
        lambda batch: [batch.rows.collect() for _ in range(3)],
    ).awaitTermination()
    assert rows_read.value == 5


@pytest.mark.parametrize(
    "job",
    [
        changes.keep_loan_states,
        changes.log_status_changes,
        changes.add_dimension_keys,
        ingest.stage_unseen_versions,
        matches.match_feeds,
    ],
)
def test_small_batch_does_not_shuffle_stored_state(
    spark_without_broadcasts, tmp_path, monkeypatch, job
):
    spark = spark_without_broadcasts
    input_dir = tmp_path / "inbox"
    shuffled_row_counts = []
    original_write = Table._write
    history = [
        database_loan(n // 2, 1 + n % 2, loan_status=str(n % 2), member_id=n)
        for n in range(2_000)
    ]
    input_dir.mkdir()
    job_args = [read_file_stream(spark, input_dir, SQLSERVER_SCHEMA)]
    if job is changes.add_dimension_keys:
        job_args.insert(
            0, build_dimensions(make_staged_loans(spark, history), LOAD_TIMES[1])
        )
    elif job in (ingest.stage_unseen_versions, matches.match_feeds):
        job_args.append(
            read_file_stream(spark, input_dir, API_SCHEMA, pathGlobFilter="none")
        )

    def run_batch(name, rows):
        write_table(input_dir, name, rows, SQLSERVER_SCHEMA)
        job(Warehouse(spark, tmp_path / "warehouse"), *job_args).awaitTermination()

    def spy_write(table, df, *args):
        if table.spark is spark:
            shuffled_row_counts.append(count_shuffled_rows(df))
        return original_write(table, df, *args)

    run_batch("history", history)
    monkeypatch.setattr(Table, "_write", spy_write)
    run_batch("news", [database_loan(7, 3)])
    assert max(shuffled_row_counts) < 100


def test_lost_checkpoint_raises_instead_of_skipping_batches(warehouse):
    df = warehouse.spark.range(1)
    table = warehouse.staging("things")
    MicroBatch(df, 5).append(table, df)
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        MicroBatch(df, 0).append(table, df)


def test_long_running_stream_compacts_small_appends(warehouse):
    df = warehouse.spark.range(1).coalesce(1)
    table = warehouse.staging("things")
    for batch_id in range(COMPACT_AT_PARTS):
        MicroBatch(df, batch_id).append(table, df)
    assert (len(table.version().parts), table.read().count()) == (1, COMPACT_AT_PARTS)
    assert not MicroBatch(df, COMPACT_AT_PARTS - 1).is_due_for(table)


def test_deliveries_wait_until_complete_and_are_loaded_once_in_order(
    warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"

    def load_and_get_last_delivery(*notices):
        for delivery_id, feed in notices:
            make_loan = database_loan if feed is SQLSERVER else service_loan
            write_table(
                tmp_path,
                f"{feed.name}{delivery_id}",
                [make_loan(delivery_id, delivery_id)],
                feed.schema,
            )
            path = tmp_path / f"{feed.name}{delivery_id}.parquet"
            deliveries.write_delivery_notice(
                warehouse.spark,
                input_dir,
                delivery_id,
                feed,
                path,
                LOAD_TIMES[delivery_id],
            )
        deliveries.load_deliveries(warehouse, input_dir).awaitTermination()
        return RunLog(warehouse).last_loaded_delivery()

    assert load_and_get_last_delivery((1, API), (2, API), (2, SQLSERVER)) == 0
    assert load_and_get_last_delivery((1, SQLSERVER)) == 2
    assert load_and_get_last_delivery((2, API), (2, SQLSERVER)) == 2
    audit_df = (
        warehouse.mart(AUDIT_TABLE)
        .read()
        .filter("model_name = 'fact_loan'")
        .drop("id", "model_name")
    )
    assert_rows(
        audit_df, [("Full", 2, LOAD_TIMES[1]), ("Incremental", 4, LOAD_TIMES[2])]
    )


def test_delivery_with_missing_column_is_rejected_and_next_is_loaded(
    warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    write_table(tmp_path, "database", [database_loan(1)], SQLSERVER_SCHEMA)
    for delivery_id, schema in ((1, API_SCHEMA[:-1]), (2, API_SCHEMA)):
        write_table(tmp_path, f"service{delivery_id}", [service_loan(2)], schema)
        for feed, filename in (
            (SQLSERVER, "database.parquet"),
            (API, f"service{delivery_id}.parquet"),
        ):
            deliveries.write_delivery_notice(
                warehouse.spark,
                input_dir,
                delivery_id,
                feed,
                tmp_path / filename,
                LOAD_TIMES[delivery_id],
            )

    with pytest.raises(
        StreamingQueryException, match="feed api lacks the columns is_deleted"
    ):
        deliveries.load_unattended(warehouse, input_dir)
    assert (
        not warehouse.staging(STAGING_TABLE).exists()
        and not warehouse.raw(API.raw_table).exists()
    )

    deliveries.load_unattended(warehouse, input_dir)
    assert [
        (run.number, run.delivery, run.is_full)
        for run in RunLog(warehouse).finished_after()
    ] == [(1, 2, True)]


def test_large_batch_is_deduplicated_without_broadcast_or_sort_aggregate(
    spark_without_broadcasts, tmp_path, monkeypatch
):
    spark = spark_without_broadcasts
    input_dir = tmp_path / "inbox"
    plans = []
    original_append = MicroBatch.append
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    input_dir.mkdir()
    streams = read_file_stream(spark, input_dir, SQLSERVER_SCHEMA), read_file_stream(
        spark, input_dir, API_SCHEMA, pathGlobFilter="none"
    )

    def spy_append(batch, table, df):
        if table.spark is spark:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_append(batch, table, df)

    monkeypatch.setattr(MicroBatch, "append", spy_append)
    for name, loan_ids in {"first": [1, 2, 2], "second": [2, 3, 3]}.items():
        write_table(
            input_dir, name, list(map(database_loan, loan_ids)), SQLSERVER_SCHEMA
        )
        ingest.stage_unseen_versions(warehouse, *streams).awaitTermination()
    assert_rows(
        warehouse.staging(ingest.LOAN_VERSIONS).read().select("loan_id"),
        ["1", "2", "3"],
    )
    assert ["Broadcast" in plan or "SortAggregate" in plan for plan in plans] == [
        False,
        False,
    ]
