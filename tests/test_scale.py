"""Test query plan properties required at scale: scan pruning, minimal shuffles and skew handling."""

import re
from types import SimpleNamespace

import pytest

from loanloom.jobs import staging
from loanloom.jobs.inputs import LOAD_TIMES, stage_extract
from loanloom.models.dimensions import PURPOSE
from loanloom.models.star import build_star
from loanloom.operators import joins
from loanloom.operators.incremental import (
    narrowed,
    filter_after_watermark,
    with_keys,
    without_keys,
)
from loanloom.operators.joins import many_to_many_join, spread_join
from loanloom.operators.ordering import with_block_id
from loanloom.operators.rows import repeat_spread
from loanloom.operators.sizing import compact_small_output, repartition_if_unsplittable
from loanloom.plans.elt import load_tables
from loanloom.plans.tables import get_stored_table
from loanloom.scratch import new_scratch_path
from loanloom.session import FULL_REWRITE_MAX_ROWS
from loanloom.sources.exports import Exports
from loanloom.sources.responses import parse_responses
from loanloom.storage.warehouse import Warehouse
from tests.support.compare import assert_rows
from tests.support.loans import database_loan, make_sources, make_staged_loans
from tests.support.shuffles import count_shuffled_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def largest_partition_fraction(df):
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_staging_uses_single_projection(spark, sample_exports, plan_of):
    assert extract_plan_operators(plan_of(staging.stg_api(spark, sample_exports))) == [
        "Scan",
        "ColumnarToRow",
        "Project",
    ]


def test_watermark_filter_is_pushed_down_to_database_feed_scan(
    spark, sample_exports, plan_of
):
    assert "GreaterThan(last_updated," in plan_of(
        filter_after_watermark(stage_extract(spark, sample_exports, 2), LOAD_TIMES[1])
    )


def test_dimension_scan_prunes_unused_columns(spark, sample_exports, plan_of):
    plan = plan_of(PURPOSE.rows(stage_extract(spark, sample_exports, 1), LOAD_TIMES[1]))
    columns_read = [
        re.findall(r"(\w+):", schema) for schema in re.findall("ReadSchema: (.*)", plan)
    ]
    assert columns_read == [["purpose", "is_deleted"]] * 2


def test_deduplication_applies_window_group_limit_before_single_shuffle(
    either_spark, sample_exports, plan_of
):
    operators = extract_plan_operators(
        plan_of(staging.loans_current(either_spark, sample_exports))
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_large_dimensions_are_not_broadcast(spark_at_scale, odd_exports, plan_of):
    plan = plan_of(
        build_star(stage_extract(spark_at_scale, odd_exports, 1), LOAD_TIMES[1])[
            "fact_loan"
        ]
    )
    assert extract_plan_operators(plan).count("SortMergeJoin") == 7
    assert all(
        "_key_hash" in columns
        for columns in re.findall(r"\) BroadcastExchange\n(.*)", plan)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_join_key_is_split_across_partitions(spark_at_scale, hot_key):
    skewed_df = spark_at_scale.range(0, 4_000, 1, 40).selectExpr(
        f"if(id % 10 > 0, {hot_key}, id) AS id"
    )
    lookup_df = spark_at_scale.range(100).groupBy("id").count()
    assert (
        largest_partition_fraction(
            skewed_df.join(lookup_df, "id", "left").filter("count IS DISTINCT FROM 0")
        )
        > 0.9
    )
    assert (
        largest_partition_fraction(
            spread_join(skewed_df, lookup_df, ["id"], "left").filter(
                "count IS DISTINCT FROM 0"
            )
        )
        < 0.45
    )


def test_hot_key_in_single_input_partition_is_split_with_default_settings(
    spark_without_broadcasts,
):
    spark = spark_without_broadcasts
    skewed_df = spark.range(0, 1_600_000, 1, 1).selectExpr(
        "if(id > 9, 7, id) AS id", "xxhash64(id) AS value"
    )
    joined_df = spread_join(
        skewed_df, spark.range(100).groupBy("id").count(), ["id"], "left"
    )
    assert (
        largest_partition_fraction(joined_df.filter("value IS DISTINCT FROM count"))
        < 0.45
    )


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_each_partition_holds_under_a_third_of_hot_key_join_output(request, session):
    skewed_df = (
        request.getfixturevalue(session)
        .range(0, 6_000, 1, 1)
        .selectExpr("id div 6000 AS k", "id")
    )
    assert (
        largest_partition_fraction(
            many_to_many_join(skewed_df, skewed_df.toDF("k", "other"), ["k"])
        )
        < 1 / 3
    )


@pytest.mark.parametrize(
    ("select", "count"), [(with_keys, 500), (without_keys, 19_500), (narrowed, 500)]
)
def test_filtering_by_batch_keys_does_not_shuffle_target_table(
    spark_without_broadcasts, select, count
):
    target_df = spark_without_broadcasts.range(20_000)
    keys_df = spark_without_broadcasts.range(0, 20_000, 40)
    filtered_df = select(target_df, keys_df, ["id"])
    assert len(filtered_df.collect()) == count
    assert count_shuffled_rows(filtered_df) < 3_000


def test_upsert_runs_hot_key_detection_once(spark_at_scale, tmp_path, calls_of):
    table = Warehouse(spark_at_scale, tmp_path).mart("things")
    detection_calls = calls_of(joins, "_hot_keys")
    table.replace(spark_at_scale.range(100).selectExpr("least(id, 9) AS k"))
    assert table.upsert(spark_at_scale.range(8, 12).toDF("k"), ["k"]).rows_removed == 92
    assert len(detection_calls) == 1


def test_updating_open_loans_does_not_rewrite_closed_loan_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(FULL_REWRITE_MAX_ROWS.name, 0)
    warehouse = Warehouse(session, tmp_path)
    loans = [
        database_loan(1),
        database_loan(2),
        database_loan(3, loan_status="Fully Paid"),
    ]
    load_tables(warehouse, make_sources(session, loans), LOAD_TIMES[1], ["fact_loan"])
    tables = [
        get_stored_table(warehouse, name)
        for name in ("stg_loans_union", "fact_base", "fact_loan")
    ]
    files_before = [set(table.read().inputFiles()) for table in tables]
    load_tables(
        warehouse,
        make_sources(session, [database_loan(1, 2)]),
        LOAD_TIMES[2],
        ["fact_loan"],
    )
    for table, files in zip(tables, files_before):
        assert_rows(
            session.read.parquet(*files.intersection(table.read().inputFiles())).select(
                "loan_id"
            ),
            ["3"],
        )
        assert table.version().row_count == 3


def test_each_response_body_is_parsed_once(spark, sample_exports, plan_of):
    assert (
        plan_of(parse_responses(Exports(spark, sample_exports).responses())).count(
            "regexp_replace(body"
        )
        == 1
    )


def test_hot_key_history_is_split_across_partitions(spark_at_scale):
    assert (
        largest_partition_fraction(
            with_block_id(
                spark_at_scale.range(5_000).selectExpr("7 AS k", "id"), "k", ["id"]
            )
        )
        < 0.3
    )


def test_large_repeat_count_is_split_across_partitions(spark):
    assert (
        largest_partition_fraction(
            repeat_spread(
                spark.range(1).selectExpr("id", "id + 100000 AS times"), "times"
            )
        )
        < 0.3
    )


def test_repeat_streams_rows_when_count_exceeds_max_array_size(spark):
    assert (
        len(
            repeat_spread(
                spark.range(1).selectExpr("id", f"id + {10**12} AS times"), "times"
            ).take(3)
        )
        == 3
    )


def test_fact_rows_for_borrower_with_many_variants_are_split_across_partitions(spark):
    staged_df = make_staged_loans(
        spark,
        [database_loan(loan_id, emp_title=str(loan_id)) for loan_id in range(100)],
    )
    fact_df = build_star(staged_df, LOAD_TIMES[1])["fact_loan"]
    assert_rows(
        fact_df.groupBy("loan_id").count(),
        [(str(loan_id), 100) for loan_id in range(100)],
    )
    assert largest_partition_fraction(fact_df) < 0.2


def test_only_small_underpartitioned_inputs_are_repartitioned(spark):
    large_df = spark.range(10**9)
    assert repartition_if_unsplittable(large_df) is large_df
    repartitioned_df = repartition_if_unsplittable(
        spark.range(0, 1_000, 1, 1), least_bytes_per_task=4_000
    )
    assert repartitioned_df.rdd.getNumPartitions() == min(
        2, spark.sparkContext.defaultParallelism
    )
    well_partitioned_df = spark.range(10**6)
    assert repartition_if_unsplittable(well_partitioned_df) is well_partitioned_df


def test_only_small_overpartitioned_outputs_are_compacted_before_write(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 50 * cores)
    df = session.range(0, 1_000, 1, 50 * cores)
    assert [
        compact_small_output(df, size_bytes).rdd.getNumPartitions()
        for size_bytes in (8_000, cores * 2**20)
    ] == [1, cores]
    assert compact_small_output(df, 2**40) is df


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")
