"""Test purging departed borrowers. Borrower selection on larger exports is checked against SQL elsewhere."""

import pyarrow.parquet as pq
import pytest

from loanloom.jobs.inputs import LOAD_TIMES
from loanloom.plans.elt import check_mart, run_elt
from loanloom.plans.purge import BORROWER_COLUMNS, purge_departed
from loanloom.plans.tables import get_stored_table
from loanloom.sources.feeds import InvalidExtractError
from loanloom.storage.warehouse import Warehouse
from tests.support.compare import assert_rows
from tests.support.loans import database_loan, make_sources

RETAINED_LOANS = [database_loan(1), database_loan(2, member_id=None)]
PURGED_LOANS = [
    database_loan(3, member_id=8),
    database_loan(4, member_id=9),
    database_loan(1, member_id=9),
]


def test_interrupted_purge_completes_on_retry_and_erases_rows_from_disk(
    warehouse, tmp_path, monkeypatch
):
    def fail_delete(*_):
        raise OSError("stopped on purpose")

    run_elt(
        warehouse,
        make_sources(warehouse.spark, RETAINED_LOANS + PURGED_LOANS),
        LOAD_TIMES[1],
    )
    latest_sources = make_sources(
        warehouse.spark,
        [*RETAINED_LOANS, database_loan(3, member_id=8, is_deleted=True)],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(warehouse.mart("dim_customer"), "delete", fail_delete)
        purge_departed(warehouse, latest_sources)

    departed_df, folders_to_expire = purge_departed(warehouse, latest_sources)

    assert_rows(departed_df, [("8", 1, 1, 0, 0), ("9", 2, 1, 0, 0)])
    assert folders_to_expire == []
    for table_name in BORROWER_COLUMNS:
        rows_on_disk = sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"warehouse/*/{table_name}/**/*.parquet")
        )
        assert (
            rows_on_disk
            == get_stored_table(warehouse, table_name).read().count()
            == (1 if table_name == "dim_customer" else 2)
        )
    assert all(result.passed for result in check_mart(warehouse))
    assert purge_departed(warehouse, latest_sources).departed.isEmpty()


def test_folders_written_by_another_process_are_reported_not_deleted(warehouse):
    run_elt(
        warehouse,
        make_sources(warehouse.spark, RETAINED_LOANS + PURGED_LOANS),
        LOAD_TIMES[1],
    )
    reopened_warehouse = Warehouse(warehouse.spark, warehouse.location)
    latest_sources = make_sources(warehouse.spark, RETAINED_LOANS)
    with pytest.raises(InvalidExtractError, match="feed sqlserver is missing"):
        purge_departed(reopened_warehouse, {"api": latest_sources["api"]})
    folders = purge_departed(reopened_warehouse, latest_sources).folders_to_expire
    assert [warehouse.spark.read.parquet(folder).count() for folder in folders] == [
        5,
        5,
        3,
        5,
    ]
