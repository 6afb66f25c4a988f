"""Tests for the storage size and Parquet encoding of tables."""

import pyarrow.parquet as pq

from loanloom.plans.landing import land
from loanloom.sources.feeds import API
from tests.support.compare import assert_rows


def test_hashed_key_compresses_to_just_over_16_bytes(warehouse, tmp_path):
    warehouse.mart("things").replace(
        warehouse.spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS k")
    )
    assert (
        16
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) / 20_000
        < 24
    )


def test_string_columns_omit_statistics_and_raw_tables_omit_dictionary_encoding(
    warehouse, tmp_path
):
    df = warehouse.spark.range(0, 900, 1, 1).selectExpr(
        "id", "nullif(string(id % 3), '0') AS label"
    )
    land(warehouse, API, df)
    warehouse.mart("things").replace(df)
    for table, has_dictionary in (
        (warehouse.raw(API.raw_table), False),
        (warehouse.mart("things"), True),
    ):
        (file,) = tmp_path.glob(f"warehouse/*/{table.name}/**/*.parquet")
        id_meta, label_meta = map(pq.read_metadata(file).row_group(0).column, (0, 1))
        assert (
            id_meta.is_stats_set,
            label_meta.is_stats_set,
            label_meta.has_dictionary_page,
        ) == (True, False, has_dictionary)
        for condition in (
            "label = '1'",
            "label > '1'",
            "label IS NULL",
            "label IS NOT NULL",
        ):
            assert_rows(table.read().filter(condition), df.filter(condition).collect())
