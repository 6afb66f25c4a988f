"""Large table rewrites: rows keep their tier without a sort, and files can be split across tasks."""

import pyarrow.parquet as pq

from loanloom.storage import table as storage
from loanloom.storage.table import SETTLED_IF
from loanloom.storage.warehouse import Warehouse
from tests.support.compare import assert_rows


def rows_by_tier(table):
    parts = zip(table.version().parts, table.folders())
    return {
        part.tier: sorted(row.id for row in table.spark.read.parquet(folder).collect())
        for part, folder in parts
    }


def test_remaining_rows_keep_their_tier_without_repartitioning(
    spark_at_scale, tmp_path, monkeypatch
):
    table = Warehouse(spark_at_scale, tmp_path).mart("things")
    partition_specs = []
    original_write = storage.write_measured
    table.replace(spark_at_scale.range(8), {SETTLED_IF: "id < 5"})

    def write_spy(df, folder, measures, partition_by, **options):
        if str(tmp_path) in folder and not df.isEmpty():
            partition_specs.append(list(partition_by))
        return original_write(df, folder, measures, partition_by, **options)

    monkeypatch.setattr(storage, "write_measured", write_spy)
    assert table.delete(spark_at_scale.range(0, 8, 3), ["id"]).rows_removed == 3
    assert partition_specs == [[], []]
    assert rows_by_tier(table) == {"settled": [1, 2, 4], "active": [5, 7]}
    table.erase_own_unused_folders()
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 5
    )


def test_each_tier_receives_only_its_own_deletion_vectors(
    spark_at_scale, tmp_path, calls_of
):
    table = Warehouse(spark_at_scale, tmp_path).mart("things")
    rewrite_calls = calls_of(storage, "without_marked")
    table.replace(spark_at_scale.range(0, 640, 1, 1), {SETTLED_IF: "id < 448"})
    assert table.upsert(spark_at_scale.range(0, 640, 2), ["id"]).rows_removed == 320
    assert sorted(
        deletion_vectors.count() for _, deletion_vectors, _ in rewrite_calls
    ) == [3, 7]
    assert_rows(table.read(), [[row_id] for row_id in range(640)])


def test_new_tier_condition_repartitions_remaining_rows(spark_at_scale, tmp_path):
    table = Warehouse(spark_at_scale, tmp_path).mart("things")
    table.replace(spark_at_scale.range(8), {SETTLED_IF: "id < 5"})
    table.delete(spark_at_scale.range(0, 8, 3), ["id"], {SETTLED_IF: "id < 2"})
    assert rows_by_tier(table) == {"settled": [1], "active": [2, 4, 5, 7]}


def test_medium_sized_file_can_be_split_across_tasks(spark, tmp_path):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    table = Warehouse(small_split_session, tmp_path).mart("things")
    table.replace(
        small_split_session.range(0, 2_500_000, 1, 1).selectExpr("xxhash64(id) AS k")
    )
    partition_ids_df = table.read().selectExpr("spark_partition_id() AS task")
    assert_rows(
        partition_ids_df.selectExpr("count(*)", "count(DISTINCT task) > 1"),
        [(2_500_000, True)],
    )
