"""Tests for ELT steps, load modes and recovery. Table contents are checked against SQL elsewhere."""

import logging
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from loanloom.jobs.inputs import LOAD_TIMES
from loanloom.jobs.loads import audit_log_append
from loanloom.models.staging import STAGING_TABLE
from loanloom.plans.audit import (
    AUDIT_TABLE,
    TableLoad,
    append_audit_log,
    import_audit_log,
)
from loanloom.plans.elt import load_tables, run_elt
from loanloom.plans.runs import RunLog
from loanloom.plans.tables import ALL_TABLES, STAR_TABLES
from loanloom.quality.data_tests import DataTestError
from loanloom.quality.readability import UnparseableValueError
from loanloom.sources.exports import Exports
from loanloom.sources.feeds import SQLSERVER, InvalidExtractError, read_feed
from tests.support.compare import assert_rows
from tests.support.loans import database_loan, service_loan, make_sources


def test_first_run_executes_all_pipeline_steps(warehouse, caplog):
    sources = make_sources(
        warehouse.spark,
        [database_loan(1), database_loan(2, is_deleted=True)],
        [service_loan(1)],
    )
    with caplog.at_level(logging.INFO, "loanloom"):
        report = run_elt(warehouse, sources, LOAD_TIMES[1])

    assert_rows(warehouse.raw("sqlsrv_loan_data").read(), sources["sqlserver"])
    assert_rows(warehouse.raw("api_loan_data").read(), sources["api"])
    assert all(
        warehouse.mart(name).version().properties["description"] for name in STAR_TABLES
    )
    mart_row_counts = {
        name: 2 if name.startswith("fact") else 1
        for name in ALL_TABLES
        if name != STAGING_TABLE
    }
    assert_rows(
        warehouse.mart(AUDIT_TABLE).read().select("model_name", "row_count"),
        mart_row_counts.items(),
    )
    for name, row_count in {STAGING_TABLE: 3, **mart_row_counts}.items():
        assert f"{name} | Full load | {row_count} rows" in caplog.text

    assert (len(report.outcomes), report.passed) == (23, False)
    with pytest.raises(DataTestError, match=r"unique\(fact_loan.loan_id\): 1 failures"):
        report.raise_for_failures()
    last_run = RunLog(warehouse).last()
    assert (last_run.finished, len(last_run.failed_tests)) == (True, 1)


def test_unfinished_full_refresh_carries_over_to_next_run(warehouse):
    run_log = RunLog(warehouse)
    run_log.finish(run_log.begin(LOAD_TIMES[1], False, ALL_TABLES))
    run_log.begin(LOAD_TIMES[2], True, ALL_TABLES)
    resumed_run = run_log.finish(run_log.begin(LOAD_TIMES[3], False, [STAGING_TABLE]))
    assert (resumed_run.is_full, resumed_run.tables) == (True, ALL_TABLES)
    assert not run_log.begin(LOAD_TIMES[3], False, ALL_TABLES).is_full


def test_newly_added_table_gets_a_full_load(warehouse):
    sources = make_sources(
        warehouse.spark, [database_loan(1), database_loan(2, updated=None)]
    )
    load_tables(warehouse, sources, LOAD_TIMES[1], [STAGING_TABLE])
    loads = load_tables(warehouse, sources, LOAD_TIMES[2], ["fact_base"])
    assert [load[:3] for load in loads] == [
        (STAGING_TABLE, "Incremental", 0),
        ("fact_base", "Full", 2),
    ]


def test_invalid_arguments_are_rejected_before_any_write(warehouse):
    sources = make_sources(warehouse.spark, [database_loan(1)])
    with pytest.raises(InvalidExtractError, match="feed api lacks the columns dti"):
        run_elt(
            warehouse, {**sources, "api": sources["api"].drop("dti")}, LOAD_TIMES[1]
        )
    with pytest.raises(InvalidExtractError, match="feed api is missing"):
        run_elt(warehouse, {"sqlserver": sources["sqlserver"]}, LOAD_TIMES[1], "full")
    with pytest.raises(ValueError, match="named among"):
        run_elt(warehouse, {"fax": sources["api"]}, LOAD_TIMES[1])
    with pytest.raises(ValueError, match="time zone"):
        run_elt(warehouse, sources, datetime.now(UTC))
    with pytest.raises(ValueError, match="unknown tables"):
        load_tables(warehouse, sources, LOAD_TIMES[1], ["dim_weather"])
    assert warehouse.files.names_in("") == []


def test_exports_missing_a_column_are_rejected_instead_of_null_filled(spark, tmp_path):
    sources = make_sources(spark, [database_loan(1)], [service_loan(2)])
    sources["sqlserver"].write.parquet(str(tmp_path / "sqlsrv_loans_1.parquet"))
    sources["api"].drop("is_deleted").write.parquet(
        str(tmp_path / "api_loans_1.parquet")
    )
    with pytest.raises(
        InvalidExtractError, match="feed api lacks the columns is_deleted"
    ):
        Exports(spark, tmp_path).extract(1)


@pytest.mark.parametrize(
    "lacking", [("is_deleted",), ("id", "emp_title", "last_updated")]
)
def test_read_feed_accepts_null_columns_but_detects_columns_missing_from_a_later_file(
    spark, tmp_path, lacking
):
    loans = [database_loan(-1, emp_title="\U0010ffff", is_deleted=True), {}]
    arrow_table = make_sources(spark, loans)["sqlserver"].toArrow()
    pq.write_table(arrow_table, tmp_path / "1.parquet")
    pq.write_table(arrow_table[1:], tmp_path / "2.parquet")
    assert read_feed(spark, SQLSERVER, str(tmp_path)).count() == 3

    pq.write_table(arrow_table[1:].drop_columns(list(lacking)), tmp_path / "3.parquet")
    with pytest.raises(InvalidExtractError) as exc_info:
        read_feed(spark, SQLSERVER, str(tmp_path))
    assert exc_info.value.missing_columns == lacking


def test_unparseable_values_can_abort_a_run_before_staging(warehouse):
    sources = make_sources(warehouse.spark, [database_loan(1, dti="12.5%")])
    with pytest.raises(UnparseableValueError, match="dti"):
        run_elt(warehouse, sources, LOAD_TIMES[1], refuse_unreadable=True)
    assert not warehouse.staging(STAGING_TABLE).exists()
    assert not RunLog(warehouse).last().finished


def test_audit_log_append_preserves_history_and_is_idempotent(warehouse, odd_exports):
    history_df = Exports(warehouse.spark, odd_exports).table(AUDIT_TABLE)
    last_id = import_audit_log(warehouse, history_df)
    for _ in range(2):
        append_audit_log(
            warehouse,
            [TableLoad("dim_term", "Full", 3, 0, 3, None)],
            LOAD_TIMES[1],
            run_number=1,
        )
    appended_row = (last_id + 1, "dim_term", "Full", 3, LOAD_TIMES[1])
    assert_rows(
        warehouse.mart(AUDIT_TABLE).read(), [*history_df.collect(), appended_row]
    )
    with pytest.raises(ValueError, match="already"):
        import_audit_log(warehouse, history_df)
