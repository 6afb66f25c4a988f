"""Test which inputs a restarted run re-ingests and which it reuses."""

import pytest

from loanloom.jobs.inputs import LOAD_TIMES
from loanloom.models.staging import STAGING_TABLE
from loanloom.plans.drill import run_with_simulated_crash
from loanloom.plans.landing import land
from loanloom.sources.exports import Exports
from loanloom.sources.feeds import API, FEEDS
from loanloom.storage.warehouse import Warehouse
from tests.support.compare import assert_rows


@pytest.mark.parametrize("read", [Exports.extract, Exports.extract_as_delivered])
def test_unchanged_files_are_ingested_once_per_run(warehouse, odd_exports, read):
    exports = Exports(warehouse.spark, odd_exports)
    for run_number in (1, 1, 2):
        assert run_with_simulated_crash(
            warehouse, read(exports, 1), LOAD_TIMES[run_number], STAGING_TABLE
        )
        reopened_warehouse = Warehouse(warehouse.spark, warehouse.location)
        assert [
            reopened_warehouse.raw(feed.raw_table).version().number
            for feed in FEEDS.values()
        ] == [run_number, run_number]


def test_restart_reingests_modified_files_and_derived_dataframes(warehouse, tmp_path):
    spark = warehouse.spark
    export_dir = str(tmp_path / "export")
    for row_count in (2, 3):
        spark.range(row_count).write.parquet(export_dir, mode="overwrite")
        assert_rows(
            land(warehouse, API, spark.read.parquet(export_dir), 1),
            zip(range(row_count)),
        )
    export_df = spark.read.parquet(export_dir)
    for df in (
        export_df.filter("id > 0"),
        export_df,
        export_df.selectExpr("id + 1 AS id"),
        spark.range(1),
        spark.range(5),
    ):
        assert_rows(land(warehouse, API, df, 1), df.collect())
