"""Tests for the output and idempotency of strict loads, repairs and publishing."""

from datetime import date

import pytest

from loanloom.jobs.inputs import LOAD_TIMES
from loanloom.models.staging import STAGING_TABLE, filter_active, stage_all
from loanloom.plans import changes, dashboard, quarantine, strict
from loanloom.plans.elt import Mode, load_tables
from loanloom.plans.repair import repair_staging
from loanloom.quality.readability import UnparseableValueError
from loanloom.sources.feeds import API, SQLSERVER
from tests.support.compare import assert_rows
from tests.support.loans import (
    database_loan,
    service_loan,
    make_sources,
    make_staged_loans,
)


def load(warehouse, table, loans, mode=Mode.AUTO):
    load_tables(
        warehouse, make_sources(warehouse.spark, loans), LOAD_TIMES[1], [table], mode
    )


def test_lagging_feed_is_neither_skipped_nor_overwritten(warehouse):
    strict.load_staging_per_source(
        warehouse,
        make_sources(warehouse.spark, [database_loan(1, 20)], [service_loan(1, 5)]),
    )
    updated_sources = make_sources(
        warehouse.spark, [database_loan(1, 20)], [service_loan(1, 6)]
    )
    assert [
        strict.load_staging_per_source(warehouse, updated_sources).rows_written
        for _ in range(2)
    ] == [1, 0]
    staging_df = warehouse.staging(strict.STAGING_PER_SOURCE).read()
    assert_rows(
        staging_df.selectExpr("source_system", "day(last_updated)"),
        [("sqlserver", 20), ("api", 6)],
    )


def test_fact_load_removes_deleted_loans_and_reinserts_restored_loans(warehouse):
    def load_and_get_ids(*loans, mode=Mode.AUTO):
        load(warehouse, STAGING_TABLE, loans, mode)
        strict.load_base_facts_with_deletes(warehouse)
        return sorted(
            row.loan_id
            for row in warehouse.mart(strict.FACT_BASE_WITH_DELETES).read().collect()
        )

    assert load_and_get_ids(database_loan(1), database_loan(2)) == ["1", "2"]
    assert load_and_get_ids(database_loan(1, 2, is_deleted=True)) == ["2"]
    assert load_and_get_ids(database_loan(1, 3)) == ["1", "2"]
    assert strict.load_base_facts_with_deletes(warehouse).rows_written == 0
    assert load_and_get_ids(database_loan(3, 1), mode=Mode.FULL) == ["3"]


def test_customer_history_is_idempotent_per_load_time(warehouse):
    def load_history(load_number, title):
        sources = make_sources(warehouse.spark, [database_loan(1, emp_title=title)])
        return strict.load_customer_history(
            warehouse, sources, LOAD_TIMES[load_number]
        ).rows_written

    assert load_history(1, "Cook") == 1
    assert [load_history(2, None), load_history(2, None), load_history(3, None)] == [
        2,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="overlap"):
        load_history(2, "Chef")


def test_merge_ignores_stale_changes_even_for_deleted_loans(warehouse):
    spark = warehouse.spark
    table = warehouse.staging("merged")
    changes.create_merge_target(
        table, make_staged_loans(spark, [database_loan(1, 5), database_loan(2, 5)])
    )
    deletes_df = make_staged_loans(spark, [database_loan(1, 7, is_deleted=True)])
    assert [
        changes.merge_changes(table, deletes_df).rows_written for _ in range(2)
    ] == [1, 0]
    stale_changes = [database_loan(1, 6), database_loan(2, 5), database_loan(3, None)]
    changes.merge_changes(table, make_staged_loans(spark, stale_changes))
    assert_rows(
        filter_active(table.read()).select("loan_id", "action"),
        [("2", "kept"), ("3", "inserted")],
    )


def test_repair_upserts_only_missing_or_outdated_loans_and_is_idempotent(warehouse):
    unaffected_loans = [database_loan(9, 9), database_loan(None)]
    load(
        warehouse,
        STAGING_TABLE,
        [database_loan(1), database_loan(2), *unaffected_loans],
    )
    extract = [database_loan(1), database_loan(2, grade="C"), database_loan(3)]
    sources = make_sources(warehouse.spark, extract)

    assert_rows(
        repair_staging(warehouse, sources).select("loan_id", "reason"),
        [("2", "outdated"), ("3", "missing")],
    )
    assert_rows(
        warehouse.staging(STAGING_TABLE).read(),
        make_staged_loans(warehouse.spark, extract + unaffected_loans),
    )
    assert repair_staging(warehouse, sources).isEmpty()


def test_facts_with_deletes_include_repaired_loans(warehouse):
    load(warehouse, STAGING_TABLE, [database_loan(1, 9)])
    strict.load_base_facts_with_deletes(warehouse)
    repair_staging(warehouse, make_sources(warehouse.spark, [database_loan(2, 1)]))
    assert strict.load_base_facts_with_deletes(warehouse).row_count == 2


def test_every_raw_row_is_either_accepted_or_quarantined(warehouse):
    valid_loans = [database_loan(1, dti=None)]
    invalid_db_loans = [database_loan(2, dti="", issue_date="soon")]
    invalid_api_loans = [service_loan(3, last_updated="n/a")]
    sources = make_sources(
        warehouse.spark, valid_loans + invalid_db_loans, invalid_api_loans
    )
    with pytest.raises(
        UnparseableValueError, match="loan 2: can't read 'soon' as issue_date"
    ):
        quarantine.stage_with_quarantine(warehouse, sources, fail=True)
    assert warehouse.files.names_in("") == []

    parse_errors_df = quarantine.stage_with_quarantine(warehouse, sources)

    expected_quarantined = make_sources(
        warehouse.spark, invalid_db_loans, invalid_api_loans
    )
    assert_rows(
        parse_errors_df.select("loan_id", "column_name"),
        [("2", "dti"), ("2", "issue_date"), ("3", "last_updated")],
    )
    assert_rows(
        warehouse.staging(quarantine.ACCEPTED_TABLE).read(),
        stage_all(make_sources(warehouse.spark, valid_loans)),
    )
    for feed in (SQLSERVER, API):
        assert_rows(
            quarantine.get_quarantine_table(warehouse, feed).read(),
            expected_quarantined[feed.name],
        )


def test_export_is_partitioned_by_year_and_replaces_previous_export(warehouse):
    paths = set()
    for issue_dates in (["2015-01-01"], ["2022-01-01", "2023-01-01"] * 20):
        loans = [
            database_loan(loan_id, issue_date=issue_date)
            for loan_id, issue_date in enumerate(issue_dates)
        ]
        repartitioned_df = dashboard.denormalize_loans(
            make_staged_loans(warehouse.spark, loans)
        ).repartition(8)
        paths.add(dashboard.publish_loan_export(warehouse, repartitioned_df))
    (path,) = paths
    files = warehouse.spark.read.parquet(path).inputFiles()
    assert sorted(file.split("/")[-2] for file in files) == [
        "issue_year=2022",
        "issue_year=2023",
    ]


def test_summary_refresh_covers_multiple_loads_and_rewrites_only_affected_groups(
    warehouse,
):
    load(
        warehouse,
        "fact_base",
        [
            database_loan(1, loan_status=None),
            database_loan(2, loan_status="Fully Paid"),
        ],
    )
    dashboard.refresh_monthly_summary(warehouse)
    load(warehouse, "fact_base", [database_loan(1, 2, loan_status="Late 30")])
    load(warehouse, "fact_base", [database_loan(1, 3, loan_status="Late 60")])

    assert [dashboard.refresh_monthly_summary(warehouse)[2:4] for _ in range(2)] == [
        (1, 1),
        (0, 0),
    ]
    expected = [
        (date(2023, 1, 1), status, 1, 10_000.0, 1_000.0)
        for status in ("Fully Paid", "Late 60")
    ]
    assert_rows(warehouse.mart(dashboard.MONTHLY_SUMMARY).read(), expected)
