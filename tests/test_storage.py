from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from loanloom.operators.schema_change import SchemaChangeError
from loanloom.session import OBSERVATION_WAIT_SECONDS, create_local_dataframe
from loanloom.storage.catalog import register_views
from loanloom.storage.files import ConcurrentWriteError, CommitLog
from loanloom.storage.table import SETTLED_IF, WriteResult, MissingTableError
from loanloom.storage.warehouse import ANALYTICS, Warehouse
from tests.support.compare import assert_rows
from tests.support.loans import day


@pytest.fixture
def table(either_spark, tmp_path):
    return Warehouse(either_spark, tmp_path / "a folder").mart("things")


def make_table_dataframe(table, *rows, schema="k int, v string"):
    return create_local_dataframe(table.spark, rows, schema).coalesce(1)


def test_table_does_not_exist_before_first_load(warehouse):
    assert not warehouse.mart("things").exists()
    with pytest.raises(MissingTableError):
        warehouse.mart("things").read()


def test_upsert_replaces_by_key_and_returns_write_metrics(table):
    schema = "k int, last_updated timestamp_ntz"
    table.replace(
        make_table_dataframe(
            table, (1, day(9)), (1, day(1)), (2, day(2)), (None, None), schema=schema
        )
    )
    result = table.upsert(
        make_table_dataframe(
            table, (1, day(3)), (None, day(3)), (5, None), schema=schema
        ),
        ["k"],
    )
    assert result == WriteResult(
        rows_written=3, rows_removed=2, row_count=5, mark=day(3)
    )
    assert_rows(
        table.read(),
        [(1, day(3)), (2, day(2)), (5, None), (None, None), (None, day(3))],
    )


def test_upsert_can_delete_keys_including_null(table):
    table.replace(make_table_dataframe(table, (1, "a"), (2, "a"), (None, "a")))
    table.upsert(
        make_table_dataframe(table),
        ["k"],
        replaced_keys=make_table_dataframe(table, (2, ""), (None, "")),
        null_safe=True,
    )
    assert_rows(table.read(), [(1, "a")])


def test_empty_batch_does_not_commit_new_version(table):
    table.replace(make_table_dataframe(table, (1, "a")))
    version_before = table.version()
    assert table.upsert(make_table_dataframe(table), ["k"]) == WriteResult(
        0, 0, 1, None
    )
    assert table.version() == version_before


def test_upsert_into_large_table_preserves_unaffected_files(spark_at_scale, tmp_path):
    warehouse = Warehouse(spark_at_scale, tmp_path)
    table = warehouse.mart("things")
    table.replace(make_table_dataframe(table, (1, "a")))
    unaffected_files = set(table.read().inputFiles())
    table.append(make_table_dataframe(table, (2, "a"), (3, "a")))
    files_before = set(table.read().inputFiles())
    table.upsert(make_table_dataframe(table, (2, "b")), ["k"])
    assert files_before & set(table.read().inputFiles()) == unaffected_files
    assert_rows(table.read(), [(1, "a"), (2, "b"), (3, "a")])


def test_settled_tier_is_rewritten_only_when_its_rows_change(spark_at_scale, tmp_path):
    warehouse = Warehouse(spark_at_scale, tmp_path)
    table = warehouse.mart("things")
    df = spark_at_scale.range(0, 40, 1, 10).selectExpr(
        "int(id) AS k", "if(id % 2 = 0, 'done', NULL) AS v"
    )
    table.replace(df, {SETTLED_IF: "v = 'done'"})
    settled_folder, active_folder = table.folders()

    assert table.upsert(
        make_table_dataframe(table, (1, "b"), (39, "done")), ["k"]
    ) == WriteResult(2, 2, 40, None)
    assert (settled_folder in table.folders(), len(table.folders())) == (True, 4)
    assert table.unused_folders(keep_versions=1) == [active_folder]

    table.upsert(make_table_dataframe(table, (2, "b")), ["k"])
    assert settled_folder not in table.folders()
    register_views(warehouse, "tiered_")
    expected = dict(df.collect()) | {1: "b", 2: "b", 39: "done"}
    assert_rows(spark_at_scale.table("tiered_analytics.things"), expected.items())


def test_view_excludes_replaced_files(spark_at_scale, tmp_path):
    warehouse = Warehouse(spark_at_scale, tmp_path)
    table = warehouse.mart("things")
    table.replace(
        spark_at_scale.range(0, 3, 1, 3).selectExpr("int(id) AS k", "'a' AS v")
    )
    table.upsert(make_table_dataframe(table, (1, "b")), ["k"])
    register_views(warehouse, "large_")
    assert_rows(
        spark_at_scale.table("large_analytics.things"), [(0, "a"), (1, "b"), (2, "a")]
    )


def test_incremental_read_skips_files_at_or_before_watermark(warehouse):
    table = warehouse.mart("things")
    for day_number in (1, 2, 3):
        table.append(
            make_table_dataframe(
                table, [day(day_number)], schema="last_updated timestamp_ntz"
            )
        )
    assert len(table.read_newer_than(day(2)).inputFiles()) == 1
    assert_rows(table.read_newer_than(day(2)), [[day(3)]])


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_preserves_existing_rows(warehouse, write):
    table = warehouse.mart("things")
    table.replace(make_table_dataframe(table, (1, "a")))
    failing_df = warehouse.spark.range(0, 4, 1, 4).selectExpr(
        "int(id) AS k", "if(id = 3, raise_error('lost'), 'b') AS v"
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df, *([["k"]] if write == "upsert" else []))
    assert_rows(
        Warehouse(warehouse.spark, warehouse.location).mart("things").read(), [(1, "a")]
    )


def test_task_retries_do_not_double_count_rows(warehouse):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = warehouse.spark.range(0, 50_000, 1, 2).mapInArrow(
        fail_at_end_of_first_attempt, "id long"
    )
    assert warehouse.mart("things").replace(df).row_count == 50_000
    assert warehouse.mart("things").read().selectExpr(
        "count(*)", "count(DISTINCT id)"
    ).first() == (50_000, 50_000)


def test_write_metrics_are_computed_from_files_on_observation_timeout(spark, tmp_path):
    zero_timeout_session = spark.newSession()
    zero_timeout_session.conf.set(OBSERVATION_WAIT_SECONDS.name, 0)
    table = Warehouse(zero_timeout_session, tmp_path).mart("things")
    result = table.replace(
        make_table_dataframe(
            table, [day(1)], [day(2)], [None], schema="last_updated timestamp_ntz"
        )
    )
    assert result == WriteResult(
        rows_written=3, rows_removed=0, row_count=3, mark=day(2)
    )


def test_read_returns_snapshot_unaffected_by_later_writes(warehouse):
    table = warehouse.mart("things")
    table.replace(make_table_dataframe(table, (1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("k + 1 AS k", "v"))
    assert_rows(snapshot_df, [(1, "a")])
    assert_rows(table.read(), [(2, "a")])


def test_two_writers_cannot_commit_same_version(warehouse):
    CommitLog(warehouse.files, "log").write(1, {"by": "one"})
    with pytest.raises(ConcurrentWriteError):
        CommitLog(warehouse.files, "log").write(1, {"by": "other"})
    assert CommitLog(warehouse.files, "log").read(1) == {"by": "one"}


@pytest.mark.parametrize(
    ("policy", "columns", "rows"),
    [
        ("ignore", ["k", "v"], [(1, "a"), (2, None)]),
        ("append_new_columns", ["k", "v", "w"], [(1, "a", None), (2, None, True)]),
        ("sync_all_columns", ["k", "w"], [(1, None), (2, True)]),
    ],
)
def test_schema_change_policies(table, policy, columns, rows):
    table.replace(make_table_dataframe(table, (1, "a")))
    table.upsert(
        make_table_dataframe(table, (2, True), schema="k int, w boolean"),
        ["k"],
        policy=policy,
    )
    assert table.read().columns == columns
    assert_rows(table.read(), rows)


def test_recreating_dropped_column_does_not_restore_old_values(table):
    table.replace(make_table_dataframe(table, (1, "a")))
    table.upsert(
        make_table_dataframe(table, [2], schema="k int"),
        ["k"],
        policy="sync_all_columns",
    )
    table.upsert(
        make_table_dataframe(table, (3, "c"), schema="k bigint, v string"),
        ["k"],
        policy="sync_all_columns",
    )
    assert table.read().dtypes == [("k", "bigint"), ("v", "string")]
    assert_rows(table.read(), [(1, None), (2, None), (3, "c")])


def test_rejected_schema_change_reports_columns_and_writes_nothing(warehouse):
    table = warehouse.mart("things")
    table.replace(make_table_dataframe(table, (1, "a")))
    with pytest.raises(SchemaChangeError, match="added: w; removed: v; retyped: k"):
        table.upsert(
            make_table_dataframe(table, (2, True), schema="k bigint, w boolean"),
            ["k"],
            policy="fail",
        )
    assert (table.version().number, table.unused_folders()) == (1, [])


def test_compaction_leaves_old_folders_unreferenced_but_not_deleted(warehouse):
    table = warehouse.mart("things")
    for key in range(3):
        table.append(make_table_dataframe(table, (key, "a")))
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert_rows(table.read(), [(0, "a"), (1, "a"), (2, "a")])
    assert table.unused_folders(keep_versions=2) == []
    assert [
        Path(urlparse(folder).path).is_dir()
        for folder in table.unused_folders(keep_versions=1)
    ] == [True] * 3


def test_views_expose_rows_and_descriptions(warehouse):
    spark = warehouse.spark
    table = warehouse.mart("things")
    table.replace(
        make_table_dataframe(table, (1, "a")),
        {"description": "Someone's things.", "column_descriptions": {"k": "Key."}},
    )
    extra_column_df = make_table_dataframe(
        table, (2, "b", True), schema="k int, v string, w boolean"
    )
    table.upsert(
        extra_column_df,
        ["k"],
        replaced_keys=make_table_dataframe(table),
        policy="append_new_columns",
    )
    partitioned_df = make_table_dataframe(
        table, ("a", 1), ("b", None), schema="v string, k int"
    )
    warehouse.mart("by_key").replace(partitioned_df, partition_by=["k"])
    warehouse.staging("nothing").replace(make_table_dataframe(table))

    register_views(warehouse, "shop_")

    assert [table.name for table in warehouse.tables(ANALYTICS)] == ["by_key", "things"]
    assert_rows(spark.table("shop_analytics.things"), [(1, "a", None), (2, "b", True)])
    assert_rows(spark.table("shop_analytics.by_key"), [("a", 1), ("b", None)])
    assert spark.table("shop_stagings.nothing").dtypes == [
        ("k", "int"),
        ("v", "string"),
    ]
    assert (
        spark.catalog.getTable("shop_analytics.things").description
        == "Someone's things."
    )
    assert spark.catalog.listColumns("shop_analytics.things")[0].description == "Key."
