"""Test that positional deletes avoid shuffling full rows and broadcasting keys."""

import pytest

from loanloom.operators.joins import spread_join
from loanloom.operators.positions import (
    MAX_BROADCAST_WORDS,
    build_deletion_vectors,
    without_marked,
)
from loanloom.scratch import materialize
from loanloom.storage.warehouse import Warehouse
from tests.support.compare import assert_rows
from tests.support.shuffles import count_shuffled_rows


def test_large_delete_rewrites_table_without_shuffle(
    spark_at_scale, tmp_path, monkeypatch
):
    table = Warehouse(spark_at_scale, tmp_path).mart("things")
    shuffled_row_counts = []
    table.replace(spark_at_scale.range(0, 900, 1, 2))
    original_write = table._write

    def spy_write(df, *options):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_write(df, *options)

    monkeypatch.setattr(table, "_write", spy_write)
    assert table.delete(spark_at_scale.range(0, 900, 3), ["id"]).rows_removed == 300
    assert shuffled_row_counts == [0, 0]
    assert_rows(table.read(), [[row_id] for row_id in range(900) if row_id % 3])


@pytest.mark.parametrize("words", [100, MAX_BROADCAST_WORDS + 1])
@pytest.mark.parametrize("step", [3, 63])
def test_deletion_vectors_use_one_bit_per_row_regardless_of_file_splits(
    spark, tmp_path, step, words
):
    small_split_session = spark.newSession()
    path = str(tmp_path / "rows")
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 8_000)
    small_split_session.range(0, 6_400, 1, 1).write.option(
        "parquet.block.size", 4_000
    ).parquet(path)
    df = small_split_session.read.parquet(path)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    vectors_df = materialize(
        build_deletion_vectors(
            df, 6_400, small_split_session.range(0, 6_400, step), ["id"]
        )
    )
    assert vectors_df.count() == 100
    assert_rows(
        without_marked(df, vectors_df, words),
        [[row_id] for row_id in range(6_400) if row_id % step],
    )


def test_large_batch_uses_shuffled_hash_join_without_sort_or_broadcast(spark, capsys):
    vectors_df = build_deletion_vectors(
        materialize(spark.range(0, 640, 1, 1)), 640, spark.range(0, 640, 2), ["id"]
    )
    assert [row["_marked"] for row in vectors_df.collect()] == [
        0x5555_5555_5555_5555
    ] * 10
    vectors_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan and "Broadcast" not in plan


def test_uses_sort_merge_join_when_keys_exceed_task_memory(spark, capsys):
    spread_join(
        spark.range(9),
        spark.range(3),
        ["id"],
        "left_semi",
        may_broadcast=False,
        right_rows=10**12,
    ).explain()
    assert "SortMergeJoin" in capsys.readouterr().out
